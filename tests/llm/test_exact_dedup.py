"""Tests for exact deduplication."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit

from tests.llm.corpus import assert_extra_columns_preserved, documents
from tickshelf.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    split_unique_and_candidates,
)

LONG = "long " * 200_000
ROWS = [
    *((1, "Same é"), (2, "sAME é"), (3, "same É"), (4, "same é "), (5, None), (6, "")),
    *(
        (7, "twice"),
        (7, "twice"),
        (None, "twice"),
        (None, "alone"),
        (8, LONG),
        (9, LONG + "!"),
    ),
]


def test_maps_each_row_to_its_canonical_document(spark, any_slicing):
    actual = find_exact_duplicates(documents(spark, ROWS)).drop("text_sha256").collect()
    assert sorted(map(tuple, actual), key=str) == [
        *((1, 2, 2, False), (2, 2, 2, True), (3, 3, 1, True), (4, 4, 1, True)),
        *((5, 6, 2, False), (6, 6, 2, True), (7, 7, 3, True), (7, 7, 3, True)),
        *((8, 8, 1, True), (9, 9, 1, True), (None, 7, 3, False), (None, None, 1, True)),
    ]


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    docs = documents(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    rows = deduped_df.collect()
    assert_extra_columns_preserved(rows)
    assert sorted((row.doc_id for row in rows), key=str) == [2, 3, 4, 6, 7, 8, 9, None]
    assert all((row.doc_id, row.text) in ROWS for row in rows)


def test_prefilter_flags_all_duplicates_with_few_false_positives(spark):
    df = spark.range(30_000).select(greatest("id", lit(9_999)).alias("key"))
    unique_df, candidates_df = split_unique_and_candidates(df, "key")
    assert "Exchange hashpartitioning" not in unique_df._jdf.queryExecution().toString()
    assert candidates_df.filter("key = 9999").count() == 10_000
    assert 19_600 < unique_df.count() == 30_000 - candidates_df.count()


def test_saturated_prefilter_does_not_affect_results(spark, any_slicing):
    text = (col("id") % 50_000).cast("string").alias("text")
    docs = spark.range(60_000).select(col("id").alias("doc_id"), text)
    stats = drop_exact_duplicates(docs).agg(count("*"), F.min("doc_id")).first()
    assert tuple(stats) == (50_000, 10_000)
