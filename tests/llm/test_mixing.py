"""Tests for mixing sources according to target weights."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, explode, lit, sequence

from tests.llm.corpus import with_conflicting_columns
from tests.support import create_df, settings
from tickshelf.llm.mixing import (
    MixConfig,
    assign_cyclic_weights,
    permute_index,
    plan_mix,
)

RECIPE = MixConfig(block_words=16, shard_blocks=50)
SOURCE_SIZES = {"B": 100, "a": 3000, "é": 5003, None: 1897}


def make_source_docs(spark, rows):
    return with_conflicting_columns(
        create_df(spark, rows, "doc_id BIGINT, source STRING, text STRING")
    )


@pytest.fixture(scope="module")
def docs(spark):
    """Documents matching ``SOURCE_SIZES``, with every word unique and prefixed by its source."""
    rng, rows = random.Random(4), []
    for source, size in SOURCE_SIZES.items():
        boundaries = sorted([0, size, *rng.choices(range(size), k=size // 40)])
        for start, end in zip(boundaries, boundaries[1:]):
            rows.append(
                (
                    len(rows),
                    source,
                    "\n".join(f"{source}:{n}" for n in range(start, end)),
                )
            )
    return make_source_docs(spark, rows)


@pytest.fixture(scope="module")
def mix(docs):
    return plan_mix(docs, assign_cyclic_weights(docs, (5, 2, 1)), RECIPE)


@pytest.fixture(scope="module")
def blocks(docs, mix):
    return sorted(mix.blocks(docs).collect())


def test_redistributes_budget_until_no_source_exceeds_its_cap(mix):
    actual = {
        row.source: (row.weight, row.source_size, row.target)
        for row in mix.sources.collect()
    }
    assert actual == {
        "B": (5, 100, 300),
        "a": (2, 3000, pytest.approx(4009 * 2 / 3)),
        "é": (1, 5003, pytest.approx(4009 / 3)),
        None: (5, 1897, 5691),
    }


def test_blocks_meet_targets_without_repeats_within_an_epoch(docs, mix, blocks):
    word_counts = Counter(word for block in blocks for word in block.text.split())
    words_per_source = Counter(word.split(":")[0] for word in word_counts.elements())
    assert words_per_source == {"B": 300, "a": 2673, "é": 1336, "None": 5691}
    assert {(word.split(":")[0], n) for word, n in word_counts.items()} == {
        *(("B", 3), ("a", 1), ("é", 1), ("None", 3))
    }
    expected_usage = {
        row.doc_id: sum(word_counts[word] for word in row.text.split())
        for row in docs.collect()
    }
    assert {row.doc_id: row.taken for row in mix.usage().collect()} == expected_usage


def test_shards_are_full_and_randomly_sampled(blocks):
    assert [(x.shard, x.slot) for x in blocks] == [
        divmod(n, 50) for n in range(len(blocks))
    ]
    assert all(block.n_words == len(block.text.split()) <= 16 for block in blocks)
    assert sum(block.n_words < 16 for block in blocks) == 3 + 1 + 1 + 3
    top_source_counts = Counter(
        block.shard for block in blocks[:600] if block.source is None
    )
    assert all(15 < top_source_counts[shard] < 42 for shard in range(12))
    assert len(set(top_source_counts.values())) > 3


def test_mix_is_independent_of_partitioning(spark, docs, blocks):
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        repartitioned_mix = plan_mix(
            docs.repartition(5), assign_cyclic_weights(docs, (5, 2, 1)), RECIPE
        )
        assert sorted(repartitioned_mix.blocks(docs).collect()) == blocks


def test_handles_edge_case_rows_and_missing_source_weights(spark, any_slicing):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, "a", "z"),
        (2, "a", None),
        (3, "b", " "),
    ]
    docs = make_source_docs(spark, [*rows, (4, "c", "w " * 100_000)])
    mix = plan_mix(
        docs, create_df(spark, [("a", 1), ("b", 1)], "source STRING, weight INT")
    )
    assert sorted(map(tuple, mix.usage().collect()), key=str) == [
        *[(1, 2, 2, 6.0, 6, "a")] * 2,
        (2, 0, 2, 6.0, 0, "a"),
        (3, 0, 0, 0.0, 0, "b"),
        (4, 100_000, 100_000, 0.0, 0, "c"),
        (None, 1, 2, 6.0, 0, "a"),
    ]
    assert [row.text for row in mix.passages(docs).collect()] == ["x y"] * 3


def test_permutations_are_bijective_and_differ_by_key(spark):
    counts_df = create_df(spark, [(1,), (2,), (7,), (1000,)], "n BIGINT")
    df = counts_df.withColumn("index", explode(sequence(lit(0), col("n") - 1)))
    permuted_cols = [permute_index(col("index"), col("n"), lit(key)) for key in (1, 2)]
    actual = df.select("n", "index", *permuted_cols).collect()
    assert sorted((n, pos) for n, _, pos, _ in actual) == [
        tuple(row[:2]) for row in actual
    ]
    assert sum(first in (index, second) for _, index, first, second in actual) < 20
