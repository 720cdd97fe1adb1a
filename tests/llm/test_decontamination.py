"""Tests for benchmark contamination detection. All benchmark items are synthetic."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    apply_random_edits,
    generate_words,
)
from tests.support import create_df
from tickshelf.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    mark_contaminated,
    smith_waterman,
)

QUESTION = "Which of the following rivers flows through the old town of Émmerlin before it's sea?"


def benchmark(spark, items):
    return create_df(spark, items, "item_id BIGINT, text STRING")


def reference_alignment_score(item, passage):
    """Compute the Smith-Waterman score without vectorization."""
    row, best_score = [0] * (len(passage) + 1), 0
    for item_word in item:
        prev_row, row = row, [0]
        for i, passage_word in enumerate(passage):
            diagonal = prev_row[i] + (2 if item_word == passage_word else -1)
            row.append(max(0, diagonal, prev_row[i + 1] - 1, row[i] - 1))
        best_score = max(best_score, *row)
    return best_score


@given(*[st.lists(st.integers(0, 3), max_size=15)] * 2)
def test_vectorized_alignment_matches_reference(item, passage):
    assert smith_waterman(np.array(item), np.array(passage))[
        0
    ] == reference_alignment_score(item, passage)


def test_fuzzy_matches_equal_brute_force_alignment(spark):
    rng = random.Random(6)
    items = [generate_words(rng, length) for length in (15, 20, 30, 45, 60)]
    texts = [generate_words(rng, 80) for _ in range(20)]
    for item in items * 8:
        edited_item = apply_random_edits(rng, item, rng.randint(0, len(item) // 4))
        texts.append(
            generate_words(rng, rng.randrange(40))
            + edited_item
            + generate_words(rng, 20)
        )
    expected = {
        (doc_id, item_id): pytest.approx(score / len(item))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (score := reference_alignment_score(item, text) / 2)
        >= min(len(item) / 2, 13)
    }
    docs = documents(spark, enumerate(map(" ".join, texts)))
    actual = find_leaks(
        docs, benchmark(spark, enumerate(map(" ".join, items)))
    ).collect()
    assert {(row.doc_id, row.item_id): row.similarity for row in actual} == expected
    assert len(expected) == 40


def replace_words(words, positions):
    # These substitutions are synthetic test data.
    return [f"changed{i}" if i in positions else word for i, word in enumerate(words)]


@pytest.mark.parametrize(
    "copies",
    [
        pytest.param({range(3, 40, 5): 1000}, id="one edit repeated"),
        pytest.param({(): 1000, range(3, 40, 5): 1}, id="one edit beside whole copies"),
        pytest.param(
            {(): 30, range(18, 40): 1000, (4, 9, 14, *range(18, 40)): 1},
            id="one edit of the most quoted part",
        ),
        pytest.param({range(3, 40, 3): 30}, id="one n-gram left"),
    ],
)
def test_detects_edited_copies_regardless_of_leak_frequency(spark, copies):
    rng = random.Random(7)
    item = [f"word{i}" for i in range(40)]
    texts, expected = [], []
    for positions, count in copies.items():
        text = (
            generate_words(rng, 30)
            + replace_words(item, positions)
            + generate_words(rng, 30)
        )
        texts += [" ".join(text)] * count
        expected += [reference_alignment_score(item, text) / 2 / len(item)] * count
    leaks = find_leaks(
        documents(spark, enumerate(texts)), benchmark(spark, [(1, " ".join(item))])
    )
    actual = {row.doc_id: row.similarity for row in leaks.collect()}
    assert len(actual) == len(texts)
    assert actual == dict(enumerate(expected))


def test_items_with_shared_boilerplate_match_only_their_own_copies(spark):
    rng = random.Random(8)
    boilerplate = "which of the following is".split()
    items = [
        boilerplate + [f"item{n}word{i}" for i in range(15 + 3 * n)] for n in range(20)
    ]
    texts = [replace_words(item, range(8, len(item), 4)) for item in items] * 25
    texts += [
        generate_words(rng, n % 30) + boilerplate + generate_words(rng, n % 70)
        for n in range(300)
    ]
    docs = documents(spark, enumerate(map(" ".join, texts)))
    actual = find_leaks(
        docs, benchmark(spark, enumerate(map(" ".join, items)))
    ).collect()
    scores = [
        reference_alignment_score(item, text) / 2 / len(item)
        for item, text in zip(items, texts)
    ]
    expected = [(doc_id, doc_id % 20, scores[doc_id % 20]) for doc_id in range(500)]
    assert (
        sorted((row.doc_id, row.item_id, row.similarity) for row in actual) == expected
    )


def test_drops_frequent_leaks_but_keeps_boilerplate(spark):
    texts = [
        QUESTION if n % 2 else f"Which of the following is number {n}?"
        for n in range(1000)
    ]
    clean_df = drop_contaminated(
        documents(spark, enumerate(texts)), benchmark(spark, [(1, QUESTION)])
    )
    rows = clean_df.collect()
    assert_extra_columns_preserved(rows)
    assert sorted(row.doc_id for row in rows) == list(range(0, 1000, 2))


def test_handles_reformatting_cjk_text_and_edge_case_rows(spark, any_slicing):
    reformatted = f"«{QUESTION.upper().replace(' ', ',\n').replace("'", '’')}»"
    items = [
        (2, QUESTION),
        (1, QUESTION),
        (1, QUESTION),
        (3, "哪条河流经这座古老的城镇"),
        (4, "a b c"),
    ]
    items += [(5, None), (6, "x"), (None, "w w w w")]
    rows = [
        (10, reformatted),
        (10, reformatted),
        (11, "w " * 300_000 + QUESTION),
        (None, QUESTION),
    ]
    rows += [
        (12, "问：哪条河流经这座古老的城镇？"),
        (13, "A, b, c."),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    actual = mark_contaminated(
        documents(spark, rows), benchmark(spark, items)
    ).collect()
    assert_extra_columns_preserved(actual)
    assert len(actual) == len(rows)
    leaks = [
        (x.doc_id, x.n_items, x.item_id, x.similarity) for x in actual if x.contaminated
    ]
    assert sorted(leaks) == [
        *[(10, 2, 1, 1)] * 2,
        (11, 2, 1, 1),
        (12, 1, 3, 1),
        (13, 1, 4, 1),
    ]


def test_empty_benchmark_drops_no_rows(spark):
    assert (
        drop_contaminated(documents(spark, {1: QUESTION}), benchmark(spark, [])).count()
        == 1
    )
