"""Exact text deduplication, using a Bloom filter to shuffle only candidate duplicates.

The first pass maps each text hash to a few bits and keeps the bits that were hit more than once.
The second pass tests each row against that filter. A row with any unshared bit is guaranteed to be
unique and skips the shuffle. The remaining rows are grouped by their full hash, so false positives
add a little work but never drop a row.

The filter scales with the row count up to the session's broadcast limit. Beyond that the false
positive rate rises, and in the worst case every row is shuffled.

Texts are compared after ASCII lowercasing. Null is treated as empty, and texts are never truncated
before hashing. Other columns do not affect matching, and empty input gives an empty result.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bitmap_construct_agg,
    broadcast,
    coalesce,
    col,
    conv,
    count,
    explode,
    getbit,
    lit,
    lower,
    max_by,
    pmod,
    sha2,
    shiftright,
    struct,
    substring,
    unhex,
    xxhash64,
)

from tickshelf.llm.frames import unique_column_name, spread_join
from tickshelf.llm.text import lower_ascii, null_to_empty
from tickshelf.plans.settings import MAX_BROADCAST_BYTES
from tickshelf.plans.sharing import checkpoint

# Size of the bitmaps built by Spark's bitmap_construct_agg.
_PAGE_BYTES = 4096
_BITS_PER_PAGE = 8 * _PAGE_BYTES

# These give a false positive rate of about 1%.
_BITS_PER_ROW = 12
_HASHES_PER_ROW = 3


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Map each row to the row to keep from its duplicate group: the one with the largest id.

    Returns:
        ``doc_id``, ``keep_id``, ``group_size`` (row count, including duplicate rows), ``kept``
        and ``text_sha256`` for each input row. Null ids rank lowest. All rows with the same id and
        text as the retained row are marked as kept.
    """
    hashed = checkpoint(docs.select("doc_id", _text_hash().alias("text_hash")))
    unique, candidates = split_unique_and_candidates(hashed, "text_hash")
    groups = checkpoint(
        candidates.groupBy("text_hash").agg(
            F.max("doc_id").alias("keep_id"), count("*").alias("n_rows")
        )
    )
    singletons = unique.withColumns(
        {"keep_id": col("doc_id"), "n_rows": lit(1).cast("long")}
    )
    return singletons.unionByName(
        spread_join(candidates, groups, ["text_hash"])
    ).select(
        "doc_id",
        "keep_id",
        col("n_rows").alias("group_size"),
        col("doc_id").eqNullSafe(col("keep_id")).alias("kept"),
        lower(F.hex("text_hash")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id and all of its columns.

    Null ids rank lowest, and exactly one row is kept on a tie. Partial aggregation leaves one row
    per text in each task before the shuffle, so a very frequent text does not cause skew. Each pass
    rehashes the texts instead of copying them, so ``docs`` should already be materialized.
    """
    hash_col = unique_column_name(docs, "text_hash")
    hashed = docs.withColumn(hash_col, _text_hash())
    unique, candidates = split_unique_and_candidates(hashed, hash_col)
    max_id_row = max_by(struct("*"), struct("doc_id"))
    deduplicated = (
        candidates.groupBy(hash_col).agg(max_id_row.alias("row")).select("row.*")
    )
    return unique.union(deduplicated).drop(hash_col)


def split_unique_and_candidates(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split rows by key into known unique rows and candidate duplicates, shuffling neither."""
    required_pages = -(-df.count() * _BITS_PER_ROW // _BITS_PER_PAGE)
    n_pages = max(
        1, min(required_pages, MAX_BROADCAST_BYTES.get(df.sparkSession) // _PAGE_BYTES)
    )
    # All bits for a key are on one page. The coalesce makes the page non-nullable; otherwise Spark
    # would recompute the key just for a null check.
    page = coalesce(pmod(xxhash64(key), lit(n_pages)), lit(0))
    bit_positions = [
        pmod(xxhash64(key, lit(seed)), lit(_BITS_PER_PAGE))
        for seed in range(_HASHES_PER_ROW)
    ]
    collision_bitmaps = checkpoint(
        df.select(
            page.alias("page"),
            explode(array_distinct(array(bit_positions))).alias("cell"),
        )
        .groupBy("page", "cell")
        .count()
        .filter(col("count") > 1)
        .repartition("page")
        .groupBy("page")
        .agg(bitmap_construct_agg("cell").alias("bitmap"))
    )

    page_col = unique_column_name(df, "page")
    bitmap_col = unique_column_name(df, "bitmap")
    bloom_filter = broadcast(collision_bitmaps.toDF(page_col, bitmap_col))
    joined = df.join(bloom_filter, page == col(page_col), "left")
    is_candidate = reduce(
        and_, (_is_bit_set(col(bitmap_col), pos) for pos in bit_positions)
    )
    unique = joined.filter(~is_candidate)
    candidates = joined.filter(is_candidate)
    return unique.drop(page_col, bitmap_col), candidates.drop(page_col, bitmap_col)


def _is_bit_set(bitmap: Column, pos: Column) -> Column:
    byte = substring(bitmap, shiftright(pos, 3).cast("int") + 1, 1)
    return getbit(
        conv(F.hex(byte), 16, 10).cast("int"), (pos % 8).cast("int")
    ).eqNullSafe(1)


def _text_hash() -> Column:
    return unhex(sha2(lower_ascii(null_to_empty("text")), 256))
