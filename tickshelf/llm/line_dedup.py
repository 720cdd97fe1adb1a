"""Line-level deduplication of cross-document boilerplate such as menus, notices and signatures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    get,
    inline,
    length,
    lit,
    md5,
    posexplode,
    sequence,
    split,
    struct,
    transform,
    unhex,
    when,
)

from tickshelf.llm.frames import (
    join_doc_results,
    scratch_tables,
    unique_column_name,
    spread_join,
    select_versioned_texts,
)
from tickshelf.llm.text import WHITESPACE, lower_ascii, null_to_empty
from tickshelf.plans.sharing import checkpoint


def drop_common_lines(
    docs: DataFrame, *, min_documents: int = 3, min_chars: int = 20
) -> DataFrame:
    """Deduplicate common lines, keeping each only in the highest-id document that contains it.

    Texts are split on line feeds. Lines are trimmed, ASCII-lowercased and compared by a 128-bit
    hash; only hashes and positions are shuffled to find duplicates. A line repeated within a
    document counts once, and its occurrences are either all kept or all dropped.

    A null or empty text counts as one empty line. A text becomes empty if all its lines are
    dropped, and is unchanged (even if null) if none are. Rows with a null id are neither modified
    nor counted. Rows sharing an id count as one document, and each has only the common lines in its
    own text removed. Texts are never truncated. Other columns pass through unless they collide with
    an output column. Empty input produces empty output.

    Args:
        min_documents: Minimum number of documents a line must appear in to be common.
        min_chars: Minimum length of a common line, in code points after trimming.

    Returns:
        The documents with updated ``text``, ``n_lines`` (the original count) and ``n_dropped``.
    """
    with scratch_tables(docs.sparkSession) as materialize:
        occurrences_df = materialize(
            _hash_lines(docs, min_chars)
            .groupBy("line_hash", "doc_id")
            .agg(collect_set(struct("version", "position")).alias("places"))
        )
        common_lines_df = materialize(
            occurrences_df.groupBy("line_hash")
            .agg(count("*").alias("n_rows"), F.max("doc_id").alias("keeper"))
            .filter(col("n_rows") >= min_documents)
        )
        removals_df = checkpoint(
            spread_join(occurrences_df, common_lines_df, ["line_hash"])
            .filter(col("doc_id") != col("keeper"))
            .select("doc_id", inline("places"))
            .groupBy("doc_id", "version")
            .agg(collect_list("position").alias("positions"))
        )
    return _rebuild_texts(docs, removals_df)


def _split_lines() -> Column:
    return split(null_to_empty("text"), "\n")


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    trimmed_lines = transform(_split_lines(), lambda line: btrim(line, lit(WHITESPACE)))
    line_hash = unhex(md5(lower_ascii(col("line"))))
    return (
        select_versioned_texts(docs)
        .select(
            "doc_id", "version", posexplode(trimmed_lines).alias("position", "line")
        )
        .filter(length("line") >= min_chars)
        .select("doc_id", "version", "position", line_hash.alias("line_hash"))
    )


def _rebuild_texts(docs: DataFrame, removals_df: DataFrame) -> DataFrame:
    removal_col, lines_col, kept_col = (
        unique_column_name(docs, name) for name in ("loss", "lines", "kept")
    )
    n_lines = array_size(lines_col)
    n_kept = array_size(kept_col)
    dropped_positions = coalesce(
        col(removal_col)["positions"], array().cast("array<int>")
    )
    rebuilt_text = array_join(
        transform(kept_col, lambda pos: get(lines_col, pos)), "\n"
    )
    return (
        join_doc_results(docs, removals_df, removal_col)
        .withColumn(lines_col, _split_lines())
        .withColumn(
            kept_col, array_except(sequence(lit(0), n_lines - 1), dropped_positions)
        )
        .withColumns(
            {
                "text": when(n_kept < n_lines, rebuilt_text).otherwise(col("text")),
                "n_lines": n_lines.cast("long"),
                "n_dropped": (n_lines - n_kept).cast("long"),
            }
        )
        .drop(removal_col, lines_col, kept_col)
    )
