"""Tests for substring deduplication against a brute-force sliding-window reference."""

import random

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    apply_random_edits,
    assign_random_ids,
    generate_words,
    tokenize,
)
from tickshelf.llm.substring_dedup import drop_repeated_passages, find_repeated_spans


def reference_substring_dedup(texts, window):
    seen, deduplicated = set(), {}
    for doc_id in sorted(texts):
        words = tokenize(texts[doc_id])
        ngrams = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        duplicate_starts = [i for i, ngram in enumerate(ngrams) if ngram in seen]
        duplicate_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        deduplicated[doc_id] = [
            word for i, word in enumerate(words) if i not in duplicate_positions
        ]
        seen.update(ngrams)
    return deduplicated


def generate_overlapping_texts(seed, window):
    """Generate texts sharing edited excerpts, so many match a later copy but not the original."""
    rng = random.Random(seed)
    texts = [generate_words(rng, 1500), ["la"] * 300, ["la", "di"] * 200]
    texts.append(generate_words(rng, 600, vocabulary=2))
    for _ in range(120):
        words = []
        for _ in range(rng.randint(1, 3)):
            source_words = rng.choice(texts)
            start = rng.randrange(len(source_words))
            length = rng.choice([window - 1, window, window + 1, 3 * window, 700])
            words += source_words[start : start + length] + generate_words(
                rng, rng.choice([0, 1, 30])
            )
        texts.append(apply_random_edits(rng, words + ["end"] * 4, rng.randint(0, 3)))
    return assign_random_ids(
        rng, [*texts, *texts[:4], *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    )


@pytest.mark.parametrize("window", [50, 7, 1])
def test_deduplication_matches_reference_implementation(spark, window):
    texts = generate_overlapping_texts(window, window)
    rows = drop_repeated_passages(documents(spark, texts), window=window).collect()
    assert_extra_columns_preserved(rows)
    assert {
        row.doc_id: tokenize(row.text) for row in rows
    } == reference_substring_dedup(texts, window)
    for row in rows:
        assert row.n_words == len(tokenize(texts[row.doc_id]))
        assert row.n_removed == row.n_words - len(tokenize(row.text))
        assert row.n_removed or row.text == texts[row.doc_id]


def test_spans_are_maximal_and_remaining_whitespace_is_preserved(spark, any_slicing):
    overlapping_text = "x\ta b\nc d e f  y\n\nb c d"
    rows = [
        (1, "a b c d"),
        (2, "d e f d e f"),
        (3, overlapping_text),
        (3, overlapping_text),
        (None, "a b c d"),
    ]
    docs_df = documents(spark, rows)
    spans = find_repeated_spans(docs_df, window=3).collect()
    assert [(row.doc_id, list(map(tuple, row.spans))) for row in spans] == [
        (3, [(1, 7), (8, 11)])
    ]
    texts = [row.text for row in drop_repeated_passages(docs_df, window=3).collect()]
    assert sorted(texts) == [
        "a b c d",
        "a b c d",
        "d e f d e f",
        "x\ty\n\n",
        "x\ty\n\n",
    ]


def test_texts_sharing_an_id_are_deduplicated_independently(spark):
    rows = [
        (1, "a b c"),
        (1, "d e f a b c"),
        (2, "a b c x"),
        (2, "y d e f"),
        (2, "p q r s"),
    ]
    texts = [
        row.text
        for row in drop_repeated_passages(documents(spark, rows), window=3).collect()
    ]
    assert sorted(texts) == ["a b c", "d e f a b c", "p q r s", "x", "y "]


def test_removes_frequent_passage_first_seen_at_end_of_long_document(spark):
    rng = random.Random(5)
    passage = generate_words(rng, 60)
    texts = {0: " ".join(generate_words(rng, 150_000) + passage)}
    texts |= {
        n: " ".join([f"before{n}", *passage, f"after{n}"]) for n in range(1, 1200)
    }
    rows = drop_repeated_passages(documents(spark, texts)).collect()
    assert all(
        row.text == f"before{row.doc_id} after{row.doc_id}"
        for row in rows
        if row.doc_id
    )
    assert sum(row.n_removed for row in rows) == 60 * 1199
