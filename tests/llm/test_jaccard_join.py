"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_extra_columns_preserved,
    documents,
    apply_random_edits,
    assign_random_ids,
    generate_words,
    tokenize,
)
from tests.support import settings
from tickshelf.llm import jaccard_join
from tickshelf.llm.frames import scratch_tables
from tickshelf.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similar_pairs,
    find_similarity_components,
)


def shingles(text, width):
    words = tokenize(ascii_lower(text))
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[i : i + width]) for i in starts)


def brute_force_similar_pairs(sets, threshold):
    return {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in combinations(sorted(sets), 2)
        if sets[a]
        and len(sets[a] & sets[b]) >= Fraction(str(threshold)) * len(sets[a] | sets[b])
    }


def brute_force_components(ids, edges):
    components = {doc_id: {doc_id} for doc_id in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {doc_id: min(component) for doc_id, component in components.items()}


def generate_near_duplicate_corpus(seed):
    """Generate near-duplicates around each threshold and size band, plus chains and boilerplate."""
    rng = random.Random(seed)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "A b", "a  B", "a b c"]
    boilerplate = generate_words(rng, 60)
    for length in (6, 12, 20, 30, 45, 68, 100, 150, 230, 900):
        base = generate_words(rng, length)
        texts += [
            apply_random_edits(rng, base, rng.randint(0, 1 + length // 20))
            for _ in range(12)
        ]
        texts += [base[: length * percent // 100] for percent in (72, 80, 85, 86, 93)]
        texts += [boilerplate + generate_words(rng, length // 6) for _ in range(3)]
    chain_words = generate_words(rng, 400)
    texts += [chain_words[i : i + 100] for i in range(0, 300, 7)]
    return assign_random_ids(
        rng, texts + [generate_words(rng, 25, vocabulary=2) for _ in range(40)]
    )


@pytest.fixture
def tiny_tiles(monkeypatch):
    monkeypatch.setattr(jaccard_join, "_BLOCK_DOCUMENTS", 4)


@pytest.mark.parametrize("width, threshold", [(4, 0.85), (1, 0.5), (2, 0.95)])
def test_finds_each_similar_pair_of_distinct_sets_once(
    spark, tiny_tiles, width, threshold
):
    texts = generate_near_duplicate_corpus(width)
    sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    min_id_by_set = {
        sets[doc_id]: doc_id for doc_id in sorted(sets, reverse=True) if sets[doc_id]
    }
    actual = find_similar_pairs(
        documents(spark, texts), SimilarityConfig(width, threshold)
    )

    members = [
        (doc_id, len(shingle_set), min_id_by_set.get(shingle_set, doc_id))
        for doc_id, shingle_set in sets.items()
    ]
    assert sorted(map(tuple, actual.members.collect())) == sorted(members)
    pairs = brute_force_similar_pairs(
        {doc_id: shingle_set for shingle_set, doc_id in min_id_by_set.items()},
        threshold,
    )
    assert sorted(map(tuple, actual.pairs.collect())) == [
        (*x, pairs[x]) for x in sorted(pairs)
    ]


def test_components_match_brute_force(spark, tiny_tiles, any_slicing):
    texts = generate_near_duplicate_corpus(7)
    sets = {doc_id: shingles(text, 5) for doc_id, text in texts.items()}
    actual = find_similarity_components(documents(spark, texts)).collect()
    expected = brute_force_components(texts, brute_force_similar_pairs(sets, 0.8))
    assert {row.doc_id: row.component_id for row in actual} == expected


def test_large_near_duplicate_cluster_requires_no_tiles(spark, monkeypatch):
    rng = random.Random(3)
    base = generate_words(rng, 215)
    texts = assign_random_ids(
        rng, [apply_random_edits(rng, base, 1) for _ in range(1500)]
    )
    original_tiles = jaccard_join._CandidateIndex.tiles
    tile_row_counts = []

    def tiles_spy(*args):
        tile_row_counts.append((df := original_tiles(*args)).count())
        return df

    monkeypatch.setattr(jaccard_join._CandidateIndex, "tiles", tiles_spy)
    actual = find_similarity_components(documents(spark, texts)).collect()
    assert {row.component_id for row in actual} == {min(texts)}
    assert tile_row_counts == [0]


def test_hub_join_does_not_fan_out_for_cluster_near_threshold(spark, monkeypatch):
    # Synthetic copies with enough edits that only some pairs meet the similarity threshold.
    rng = random.Random(5)
    base = generate_words(rng, 400)
    texts = assign_random_ids(
        rng, [apply_random_edits(rng, base, rng.randint(4, 12)) for _ in range(300)]
    )
    original_join = jaccard_join.spread_join
    fanout_ratios = []

    def join_spy(df, *args, **kwargs):
        joined = original_join(df, *args, **kwargs)
        if "probes" in df.columns:
            candidates_df = joined.filter(
                "whole = other_whole AND probes != other_probes"
            )
            fanout_ratios.append(candidates_df.count() / df.count())
        return joined

    monkeypatch.setattr(jaccard_join, "spread_join", join_spy)
    actual = find_similarity_components(documents(spark, texts)).collect()
    pairs = brute_force_similar_pairs(
        {doc_id: shingles(text, 5) for doc_id, text in texts.items()}, 0.8
    )
    assert {row.doc_id: row.component_id for row in actual} == brute_force_components(
        texts, pairs
    )
    assert fanout_ratios == [1]


def test_threshold_is_inclusive_and_duplicate_or_null_ids_are_handled(spark):
    words = [f"w{i}" for i in range(100_000)]
    full_text, at_threshold, below_threshold = (
        " ".join(part) for part in (words, words[:80_000], words[20_001:])
    )
    rows = [
        (1, full_text),
        (1, full_text),
        (2, at_threshold),
        (2, at_threshold),
        (3, below_threshold),
        (None, full_text),
    ]
    rows += [(4, None), (5, "")]
    actual = drop_near_duplicates(
        documents(spark, rows), SimilarityConfig(shingle_words=1)
    ).collect()
    assert_extra_columns_preserved(actual)
    assert sorted((row.doc_id for row in actual), key=str) == [1, 1, 3, 4, 5, None]


def test_rejects_invalid_config():
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=0)


def test_deletion_matching_distributes_skewed_signature_across_partitions(spark):
    signature_scheme = SimilarityConfig().pigeonholes
    shingles = lit([7, 9]).cast("array<long>")
    doc_shingles = when(col("id") > 0, shingles).otherwise(F.slice(shingles, 1, 1))
    sets = (
        spark.range(6001)
        .select("id", lit(0.0), doc_shingles)
        .toDF("doc_id", "oddity", "shingles")
    )
    index_entries = jaccard_join._build_index_entries(
        sets, signature_scheme, whole=True
    )
    shuffle_conf = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, shuffle_conf), scratch_tables(spark) as materialize:
        matched = jaccard_join._find_matching_deletions(
            sets, index_entries, signature_scheme, materialize
        )
        rows = matched.select(
            "doc_id", "signature", spark_partition_id().alias("task")
        ).collect()
    assert sorted(row.doc_id for row in rows) == list(range(1, 6001))
    assert len({row.signature for row in rows}) == 1
    assert len({row.task for row in rows}) > 3
