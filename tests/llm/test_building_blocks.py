"""Tests for word hashing, the salted join, scratch tables and connected components."""

import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, count, spark_partition_id, when

from tests.llm.corpus import EDGE_CASE_TEXTS, ascii_lower, tokenize
from tests.support import create_df, settings
from tickshelf.llm.components import connected_components
from tickshelf.llm.frames import scratch_tables, spread_join
from tickshelf.llm.text import lower_ascii, normalize_whitespace, split_words
from tickshelf.llm.words import Words, ngram_hashes

texts = st.lists(
    st.none() | st.text("ab \n\x00é\xa0", max_size=40), min_size=1, max_size=6
)


@given(texts, st.integers(1, 7))
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(texts, width):
    words = Words.of(pa.array(["sliced off", *texts], pa.string())[1:])
    assert words.counts.tolist() == [len(tokenize(text)) for text in texts]
    tokens = [word for text in texts for word in tokenize(text)]
    ngrams = [tuple(tokens[i : i + width]) for i in range(len(tokens) - width + 1)]
    pairs = set(zip(ngrams, ngram_hashes(words.hashes(), width).tolist(), strict=True))
    assert (
        len(pairs) == len(set(ngrams)) == len({ngram_hash for _, ngram_hash in pairs})
    )


def test_text_normalization_only_affects_ascii(spark):
    samples = [*EDGE_CASE_TEXTS, "  A\tB \n\x85C  ", "ÄÖ K Straße"]
    df = create_df(spark, [(text,) for text in samples], "text STRING")
    result_df = df.select(
        split_words("text"), normalize_whitespace("text"), lower_ascii(col("text"))
    )
    for text, (words, normalized, lowercased) in zip(samples, result_df.collect()):
        assert (words, normalized) == (tokenize(text), " ".join(tokenize(text)))
        assert (lowercased or "") == ascii_lower(text)


def test_salted_join_distributes_skewed_key_across_partitions(spark):
    key = when(col("id") % 2 == 0, -1).otherwise(col("id"))
    df = spark.range(8000).select(col("id").alias("doc_id"), key.alias("key"))
    lookup_df = df.filter("key < 100").groupBy("key").agg(count("*").alias("n_rows"))
    shuffle_conf = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, shuffle_conf):
        joined = spread_join(df, lookup_df, ["key"], "left")
        joined = joined.withColumn("task", spark_partition_id()).collect()
    assert sorted(row.doc_id for row in joined) == list(range(8000))
    assert {row.n_rows for row in joined if row.key == -1} == {4000}
    assert len({row.task for row in joined if row.key == -1}) > 3


def test_scratch_tables_are_dropped_on_error(spark):
    with pytest.raises(ZeroDivisionError), scratch_tables(spark) as materialize:
        database = materialize(spark.range(3)).inputFiles()[0].split("/")[-4]
        assert spark.catalog.databaseExists(database)
        raise ZeroDivisionError
    assert not spark.catalog.databaseExists(database)


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(-100, 100), 200)
    edges = [
        *zip(path, path[1:]),
        *((5000, leaf) for leaf in range(1000, 2000)),
        (7000, 7000),
    ]
    with scratch_tables(spark) as materialize:
        edges_df = create_df(spark, edges * 2, "doc_id BIGINT, other_id BIGINT")
        actual = dict(connected_components(edges_df, materialize).collect())
    star_labels = dict.fromkeys([*range(1000, 2000), 5000], 1000)
    assert actual == dict.fromkeys(path, -100) | star_labels
