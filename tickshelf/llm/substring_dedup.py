"""Exact substring deduplication across documents, using seed-and-extend matching.

A *window* is a sequence of ``window`` consecutive words. It is *repeated* if it also occurs in a
document with a smaller id. Words are split on whitespace and compared exactly.

1. Winnowing selects the short n-gram with the minimum hash in each window as its *anchor*.
   Identical windows select the same anchor, and adjacent windows usually share one.
2. Each occurrence of an anchor is joined to its first occurrence in the corpus. This produces one
   seed per occurrence, regardless of how many documents share the passage.
3. Seeds that are consecutive in both documents are chained. The surrounding words are fetched
   from both documents, and the match is extended as far as possible in both directions.
4. Any unmatched window differs from the first occurrence, but may duplicate a later one.
   These few windows are grouped by their own hashes, which makes the result exact.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    floor,
    greatest,
    lit,
    min_by,
    sort_array,
    struct,
)

from tickshelf.llm.frames import (
    Materializer,
    join_doc_results,
    scratch_tables,
    unique_column_name,
    spread_join,
    select_versioned_texts,
)
from tickshelf.llm.words import (
    Words,
    map_chunks,
    chunk_slices,
    doubling_steps,
    ngram_hashes,
    counts_to_offsets,
    ragged_indices,
    as_int64,
    split_batches,
)
from tickshelf.plans.sharing import checkpoint

# First occurrences are fetched in pages of this many words, so that a widely quoted document is
# split only once rather than once per document that quotes it.
_PAGE_WORDS = 256

# Key columns for a text, and for a page of the source document where an anchor first occurs.
_DOC_KEYS = ("doc_id", "version")
_PAGE_KEYS = ("source_id", "source_version", "page")


def find_repeated_spans(docs: DataFrame, *, window: int = 50) -> DataFrame:
    """Find the maximal word spans covered by repeated windows.

    Windows are matched against the original input, so a passage counts even if its earlier copy is
    itself a duplicate. Repetition within a single document is not reported. Rows with a null id
    are excluded from both sides of the comparison.

    Returns:
        ``doc_id``, ``version`` (a hash of the text) and ``spans`` for each text with duplicates.
        Spans are zero-based ``start`` and exclusive ``end`` word indices, in ascending order.
    """
    if window < 1:
        raise ValueError("A window has at least one word")
    texts = select_versioned_texts(docs)
    with scratch_tables(docs.sparkSession) as materialize:
        chains = materialize(
            _chain_seeds(
                _find_seed_matches(
                    materialize(_select_anchors(texts, window)), materialize
                )
            )
        )
        results = materialize(
            _extend_matches(
                _attach_excerpts(texts, chains, window, materialize), window
            )
        )
        is_unmatched = col("window_hash").isNotNull()
        repeats = results.filter(~is_unmatched).select(*_DOC_KEYS, "first", "last")
        repeats = repeats.unionByName(
            _find_duplicate_windows(results.filter(is_unmatched), materialize)
        )
        return checkpoint(_merge_into_spans(repeats, window))


def drop_repeated_passages(docs: DataFrame, *, window: int = 50) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans``, along with their trailing whitespace.

    Texts are processed in full, regardless of length. Rows that share an id do not count as earlier
    copies of each other, and each is stripped only of the spans found in its own text. Other
    columns pass through unless they collide with an output column. Empty input gives empty output.

    Returns:
        The documents with their updated ``text``, ``n_words`` (before removal) and ``n_removed``.
        A null text stays null and has a word count of zero.
    """

    @arrow_udf("text string, n_words long, n_removed long")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return map_chunks(_remove_spans, texts, spans)

    result_col = unique_column_name(docs, "found")
    return (
        join_doc_results(docs, find_repeated_spans(docs, window=window), result_col)
        .withColumn(result_col, remove_spans_udf("text", col(result_col)["spans"]))
        .withColumns(
            {name: col(result_col)[name] for name in ("text", "n_words", "n_removed")}
        )
        .drop(result_col)
    )


def _select_anchors(texts: DataFrame, window: int) -> DataFrame:
    """Return each ``anchor``, its ``position``, and the ``first`` and ``last`` window using it."""
    anchor_words = (window + 1) // 2
    position_mask = np.uint64(0xFFFFFFFF)

    def winnow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = Words.of(batch["text"])
            ngrams = ngram_hashes(words.hashes(), anchor_words)
            # Pack the position into the low bits so that ties resolve to the leftmost minimum hash.
            rolling_min = ngrams & ~position_mask | np.arange(
                len(ngrams), dtype=np.uint64
            )
            for step in doubling_steps(window - anchor_words + 1):
                rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            row, start = ragged_indices(np.maximum(words.counts - window + 1, 0))
            anchor_idx = as_int64(
                rolling_min[words.bounds[row] + start] & position_mask
            )
            first, last = _run_bounds(np.diff(anchor_idx) == 0, len(anchor_idx))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row[first]),
                    "version": batch["version"].take(row[first]),
                    "anchor": as_int64(ngrams[anchor_idx[first]]),
                    "position": anchor_idx[first] - words.bounds[row[first]],
                    "first": start[first],
                    "last": start[last],
                }
            )

    schema = (
        "doc_id long, version long, anchor long, position long, first long, last long"
    )
    return texts.mapInArrow(winnow, schema)


def _find_seed_matches(anchors: DataFrame, materialize: Materializer) -> DataFrame:
    """Find occurrences of shared anchors, with the ``shift`` to their position in ``source_id``."""
    first_occurrences = materialize(
        anchors.groupBy("anchor")
        .agg(
            F.min("doc_id").alias("source_id"),
            min_by("version", "doc_id").alias("source_version"),
            min_by("position", "doc_id").alias("source_position"),
            F.count("*").alias("n_rows"),
            F.max("doc_id").alias("last_id"),
        )
        .filter(col("source_id") < col("last_id"))
        .drop("last_id")
    )
    shift = col("source_position") - col("position")
    return (
        spread_join(anchors, first_occurrences, ["anchor"])
        .filter(expr("doc_id != source_id OR version != source_version") | (shift != 0))
        .select(
            *(*_DOC_KEYS, "first", "last", "source_id", "source_version"),
            shift.alias("shift"),
            floor(col("source_position") / _PAGE_WORDS).alias("page"),
        )
    )


def _chain_seeds(seeds: DataFrame) -> DataFrame:
    return _merge_ranges(seeds, [*_DOC_KEYS, *_PAGE_KEYS, "shift"], reach=1)


def _merge_ranges(ranges: DataFrame, keys: list[str], reach: int) -> DataFrame:
    """Merge ranges per key where ``first`` is at most ``reach`` past a preceding ``last``."""
    window_spec = Window.partitionBy(*keys).orderBy("first", "last")
    merge_limit = (
        F.max("last").over(window_spec.rowsBetween(Window.unboundedPreceding, -1))
        + reach
    )
    return (
        ranges.withColumn("is_new", coalesce(col("first") > merge_limit, lit(True)))
        .withColumn("number", count_if("is_new").over(window_spec))
        .groupBy(*keys, "number")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .drop("number")
    )


def _attach_excerpts(
    texts: DataFrame, chains: DataFrame, window: int, materialize: Materializer
) -> DataFrame:
    """Fetch each chain's ``text``, source ``page_text`` and word offset in that page (``skip``)."""
    page_start = greatest(col("page") * _PAGE_WORDS - window, lit(0))
    pages = materialize(chains.groupBy(*_PAGE_KEYS).agg(F.count("*").alias("n_rows")))
    requests = chains.select(
        *(*_DOC_KEYS, *_PAGE_KEYS),
        col("first").alias("start"),
        (col("last") + window).alias("end"),
        (col("first") + col("shift") - page_start).alias("skip"),
    ).unionByName(
        pages.select(
            col("source_id").alias("doc_id"),
            col("source_version").alias("version"),
            *_PAGE_KEYS,
            page_start.alias("start"),
            ((col("page") + 1) * _PAGE_WORDS + window).alias("end"),
        ),
        allowMissingColumns=True,
    )
    request = struct(*_PAGE_KEYS, "start", "end", "skip")
    requests_by_doc = requests.groupBy(*_DOC_KEYS).agg(
        collect_list(request).alias("requests")
    )
    long_fields = ", ".join(
        f"{name} long" for name in (*_DOC_KEYS, *_PAGE_KEYS, "start", "skip")
    )
    excerpts = materialize(
        texts.join(requests_by_doc, [*_DOC_KEYS]).mapInArrow(
            _extract_excerpts, f"{long_fields}, text string"
        )
    )
    is_page = col("skip").isNull()
    page_texts = excerpts.filter(is_page).select(
        *_PAGE_KEYS, col("text").alias("page_text")
    )
    return spread_join(excerpts.filter(~is_page), page_texts, _PAGE_KEYS, counts=pages)


def _extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = Words.of(batch["text"])
        requests = batch["requests"].flatten()
        row, _ = ragged_indices(batch["requests"].value_lengths().to_numpy())
        for chunk in chunk_slices(np.full(len(row), _PAGE_WORDS)):
            chunk_requests, doc_idx = requests[chunk], row[chunk]
            first, end = (
                _global_word_indices(words, doc_idx, chunk_requests.field(x))
                for x in ("start", "end")
            )
            excerpts = [
                (
                    words.data[words.starts[start] : words.ends[stop - 1]]
                    if start < stop
                    else b""
                )
                for start, stop in zip(first.tolist(), end.tolist())
            ]
            yield pa.record_batch(
                {name: batch[name].take(doc_idx) for name in _DOC_KEYS}
                | {
                    name: chunk_requests.field(name)
                    for name in (*_PAGE_KEYS, "start", "skip")
                }
                | {"text": pa.array(excerpts, pa.binary()).view(pa.string())}
            )


def _global_word_indices(
    words: Words, row: np.ndarray, local_indices: pa.Array
) -> np.ndarray:
    return np.minimum(
        words.bounds[row] + local_indices.to_numpy(), words.bounds[row + 1]
    )


def _extend_matches(excerpts: DataFrame, window: int) -> DataFrame:
    """Return the window ranges that match an earlier document, and hashes of unmatched windows."""

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            excerpt = Words.of(batch["text"])
            page = Words.of(batch["page_text"])
            hashes = excerpt.hashes()
            row, position = ragged_indices(excerpt.counts)
            page_position = position + batch["skip"].to_numpy()[row]
            is_equal = (page_position >= 0) & (page_position < page.counts[row])
            is_equal[is_equal] = (
                hashes[is_equal]
                == page.hashes()[(page.bounds[row] + page_position)[is_equal]]
            )

            row, position = ragged_indices(np.maximum(excerpt.counts - window + 1, 0))
            word_idx, cumulative_matches = excerpt.bounds[
                row
            ] + position, counts_to_offsets(is_equal)
            is_match = (
                cumulative_matches[word_idx + window] - cumulative_matches[word_idx]
                == window
            )
            doc_id, version = (batch[name].to_numpy()[row] for name in _DOC_KEYS)
            start = batch["start"].to_numpy()[row] + position

            repeats = np.flatnonzero(
                is_match & (batch["source_id"].to_numpy()[row] < doc_id)
            )
            first, last = _run_bounds(
                np.diff(word_idx[repeats] + row[repeats]) == 1, len(repeats)
            )
            first, last, null_hash = (
                repeats[first],
                repeats[last],
                pa.nulls(len(first), pa.int64()),
            )
            yield build_batch(
                doc_id[first],
                version[first],
                start[first],
                start[last],
                null_hash,
                null_hash,
            )

            unmatched = np.flatnonzero(~is_match)
            high, low = (
                as_int64(ngram_hashes(hashes, window, seed)[word_idx[unmatched]])
                for seed in (0, 1)
            )
            checksum = low & 0xFFFFFFFF
            yield build_batch(
                doc_id[unmatched],
                version[unmatched],
                start[unmatched],
                start[unmatched],
                high,
                checksum,
            )

    column_names = [*_DOC_KEYS, "first", "last", "window_hash", "window_check"]

    def build_batch(*columns: np.ndarray | pa.Array) -> pa.RecordBatch:
        return pa.record_batch(list(columns), column_names)

    return excerpts.mapInArrow(
        extend, ", ".join(f"{name} long" for name in column_names)
    )


def _run_bounds(continues: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each run's first and last index. ``continues[i]`` joins item ``i`` to ``i + 1``."""
    breaks = np.flatnonzero(~continues)
    return np.append(0, breaks + 1)[:count], np.append(breaks, count - 1)[:count]


def _find_duplicate_windows(windows: DataFrame, materialize: Materializer) -> DataFrame:
    join_keys = ["window_hash", "window_check"]
    duplicate_hashes = materialize(
        windows.groupBy(join_keys)
        .agg(F.min("doc_id").alias("source_id"), F.count("*").alias("n_rows"))
        .filter(col("n_rows") > 1)
    )
    duplicates = spread_join(windows.drop("last"), duplicate_hashes, join_keys).filter(
        "source_id < doc_id"
    )
    return duplicates.select(*_DOC_KEYS, "first", col("first").alias("last"))


def _merge_into_spans(repeats: DataFrame, window: int) -> DataFrame:
    span = struct(col("first").alias("start"), (col("last") + window).alias("end"))
    merged = _merge_ranges(repeats, [*_DOC_KEYS], reach=window)
    return merged.groupBy(*_DOC_KEYS).agg(sort_array(collect_list(span)).alias("spans"))


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = Words.of(texts)
    row, _ = ragged_indices(spans.value_lengths().fill_null(0).to_numpy())
    first, end = (
        _global_word_indices(words, row, spans.flatten().field(x))
        for x in ("start", "end")
    )
    text_ends = words.text_starts[1:] - 1
    word_starts = np.append(words.starts, len(words.data))
    byte_starts, byte_ends = (
        np.minimum(word_starts[word_idx], text_ends[row]) for word_idx in (first, end)
    )

    keep_mask = np.ones(words.text_starts[-1], np.bool_)
    keep_mask[text_ends] = False
    for start, stop in zip(byte_starts.tolist(), byte_ends.tolist()):
        keep_mask[start:stop] = False

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(row, values, len(texts)).astype(np.int64)

    lengths = text_ends - words.text_starts[:-1] - sum_per_text(byte_ends - byte_starts)
    deduped_texts = pa.StringArray.from_buffers(
        len(texts),
        pa.py_buffer(counts_to_offsets(lengths).astype(np.int32)),
        pa.py_buffer(np.frombuffer(words.data, np.uint8, len(keep_mask))[keep_mask]),
        pa.py_buffer(np.packbits(texts.is_valid().to_numpy(False), bitorder="little")),
    )
    columns = [deduped_texts, words.counts, sum_per_text(end - first)]
    return pa.StructArray.from_arrays(columns, ["text", "n_words", "n_removed"])
