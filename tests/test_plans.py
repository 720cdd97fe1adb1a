"""Tests for slicing skewed series, broadcast sizing, checkpointing and concurrent actions."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import array_repeat, col, lit, struct, when

from tests.support import create_df, settings
from tickshelf.plans.lookups import fits_broadcast, lookup_join
from tickshelf.plans.settings import MAX_BROADCAST_BYTES, MIN_SLICE_ROWS
from tickshelf.plans.sharing import alongside, checkpoint, shared_folder
from tickshelf.plans.slices import SLICE, Slices
from tickshelf.plans.workspace import Workspace

ROW_COUNT = 60_000


@pytest.fixture
def skewed(spark):
    """Yield rows where one third share a key and timestamp and another third have a null key."""
    bucket = col("id") % 3
    key = when(bucket == 0, "hot").when(bucket == 1, (col("id") % 500).cast("string"))
    with settings(spark, {MIN_SLICE_ROWS.key: 100}):
        yield spark.range(ROW_COUNT).select(
            key.alias("key"),
            when(bucket == 0, 5).otherwise(col("id")).alias("time"),
            col("id").alias("seq"),
        )


def test_splits_only_skewed_keys_into_small_slices(skewed):
    sliced_df = Slices.plan(skewed, ["key"], ["time", "seq"]).assign(skewed)
    sizes = sliced_df.groupBy("key", SLICE).count().collect()

    assert max(size["count"] for size in sizes) < ROW_COUNT / 25
    assert len([size for size in sizes if size.key not in ("hot", None)]) == 500


def test_slices_follow_sort_order_regardless_of_partitioning(skewed):
    slices = Slices.plan(skewed, ["key"], ["time", "seq"])
    hot_key_df = skewed.filter(col("key") == "hot")
    slice_ids = [
        [row[SLICE] for row in slices.assign(df).orderBy("time", "seq").collect()]
        for df in (hot_key_df, hot_key_df.repartition(5))
    ]
    assert slice_ids[0] == slice_ids[1] == sorted(slice_ids[0])


def test_slicing_requires_temporal_or_integer_order_columns(skewed):
    with pytest.raises(TypeError, match="Cannot slice"):
        Slices.plan(skewed, [], ["key"])


def test_string_length_counts_toward_broadcast_threshold(spark):
    with settings(spark, {MAX_BROADCAST_BYTES.key: 1_000}):
        assert fits_broadcast(create_df(spark, [("short",), (None,)], "text STRING"))
        assert not fits_broadcast(create_df(spark, [("long" * 300,)], "text STRING"))
        assert not fits_broadcast(
            create_df(spark, [(["long"] * 300,)], "texts ARRAY<STRING>")
        )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, skewed, how):
    lookup_df = create_df(
        spark, [("hot", 1), ("hot", 2), (None, 3), ("7", 4)], "key STRING, value INT"
    )
    renamed_df = lookup_df.withColumnRenamed("key", "other")
    expected_df = skewed.join(
        renamed_df, col("key").eqNullSafe(col("other")), how
    ).drop("other")
    salted_df = lookup_join(skewed, lookup_df, ["key"], how, broadcast=False)

    assert salted_df.columns == expected_df.columns
    assert salted_df.count() == expected_df.count()
    assert salted_df.exceptAll(expected_df).isEmpty()


def test_lookup_is_broadcast_only_within_threshold(spark, skewed, capsys):
    lookup_df = create_df(spark, [("hot", 1)], "key STRING, value INT")
    lookup_join(skewed, lookup_df, ["key"]).explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out

    with settings(spark, {MAX_BROADCAST_BYTES.key: 10}):
        lookup_join(skewed, lookup_df, ["key"]).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_broadcast_estimate_uses_in_memory_size_of_nested_values(spark):
    spans = array_repeat(struct(lit(1).alias("start"), lit(2).alias("end")), 1_000)
    for limit, fits in ((320_000, False), (330_000, True)):
        with settings(spark, {MAX_BROADCAST_BYTES.key: limit}):
            assert fits_broadcast(spark.range(10).withColumn("spans", spans)) == fits


def test_checkpoints_and_new_workspaces_use_shared_directory(spark):
    first = Workspace.open(spark)
    second = Workspace.open(spark)

    assert checkpoint(spark.range(3)).count() == 3
    assert shared_folder(spark) in spark.sparkContext.getCheckpointDir()
    assert shared_folder(spark) in first.folder("progress")
    assert first.database != second.database
    assert Workspace.open(spark, first.database) == first


def test_cluster_requires_shared_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_concurrent_action_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError), alongside(spark, lambda: 1 / 0):
        pass
