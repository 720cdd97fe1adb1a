"""Join and materialization helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tickshelf.llm.text import null_to_empty
from tickshelf.plans.lookups import broadcast_if_small
from tickshelf.plans.settings import SHUFFLE_PARTITIONS
from tickshelf.plans.workspace import Workspace

Materializer = Callable[[DataFrame], DataFrame]

_ROWS_PER_SALT = 200
_MAX_SALTED_KEYS = 20_000


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that writes a DataFrame to shared storage and reads it back.

    The tables live in a temporary database that is dropped when the context exits. Checkpoint any
    result that is needed afterwards.
    """
    step_ids = count()

    def materialize(rows: DataFrame) -> DataFrame:
        path = workspace.folder(f"step-{next(step_ids)}")
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    with Workspace.temporary(spark) as workspace:
        yield materialize


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping null ids and replacing null texts with ``""``."""
    docs_with_id = docs.filter(col("doc_id").isNotNull())
    return docs_with_id.select(
        col("doc_id").cast("long"), null_to_empty("text").alias("text")
    )


def select_versioned_texts(docs: DataFrame) -> DataFrame:
    """Like ``select_texts_with_id``, plus a ``version`` hash to distinguish texts sharing an id."""
    return select_texts_with_id(docs).withColumn("version", _version_hash())


def _version_hash() -> Column:
    return xxhash64(null_to_empty("text"))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def join_doc_results(
    docs: DataFrame, results: DataFrame, result_col: str, how: str = "left"
) -> DataFrame:
    """Join per-document results to ``docs`` as the struct column ``result_col``.

    Args:
        results: Materialized DataFrame with at most one row per ``doc_id``, or per ``doc_id`` and
            ``version`` if that column is present. It is broadcast if its measured size allows,
            which avoids shuffling the texts; otherwise both sides are shuffled by id.
    """
    result_structs = broadcast_if_small(results).select(struct("*").alias(result_col))
    join_condition = col("doc_id") == col(result_col)["doc_id"]
    if "version" in results.columns:
        join_condition &= _version_hash() == col(result_col)["version"]
    return docs.join(result_structs, join_condition, how)


def spread_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str] = ("doc_id",),
    counts: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join, salting hot keys across several tasks to mitigate skew.

    Only the top ``_MAX_SALTED_KEYS`` keys are broadcast and salted. Any other key accounts for at
    most ``1 / _MAX_SALTED_KEYS`` of the rows, so it does not need salting.

    Args:
        on: Equi-join keys, which must be present and non-null on both sides.
        how: ``inner``, ``left`` or ``left_semi``.
        spread_by: Columns of ``rows`` hashed to derive the salt. They should vary within a key.
        counts: Materialized DataFrame with each key's row count as ``n_rows``. Defaults to
            ``lookup``. The counts affect only performance, never the result.
    """
    n_salts = least(
        ceil(col("n_rows") / _ROWS_PER_SALT),
        lit(SHUFFLE_PARTITIONS.get(rows.sparkSession)),
    )
    hot_keys = broadcast(
        (lookup if counts is None else counts)
        .filter(col("n_rows") > _ROWS_PER_SALT)
        .orderBy(desc("n_rows"), *on)
        .limit(_MAX_SALTED_KEYS)
        .select(*on, n_salts.cast("int").alias("_ways"))
    )
    salts_per_key = coalesce("_ways", lit(1))
    salted = rows.join(hot_keys, list(on), "left").withColumn(
        "_salt", pmod(F.hash(*spread_by), salts_per_key)
    )
    replicated = lookup.join(hot_keys, list(on), "left").withColumn(
        "_salt", explode(sequence(lit(0), salts_per_key - 1))
    )
    return (
        salted.drop("_ways")
        .join(replicated.drop("_ways"), [*on, "_salt"], how)
        .drop("_salt")
    )
