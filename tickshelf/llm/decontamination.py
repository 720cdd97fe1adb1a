"""Detect training documents that contain exact or approximate copies of test items.

Texts are tokenized into lowercase runs of letters and digits, ignoring punctuation and whitespace.

1. Use every word n-gram of an item as a seed. Frequent n-grams are kept because a leak inflates the
   frequency of its own n-grams, so a document's matches never depend on the rest of the corpus.
2. Find seed hits in a single scan. A size-bounded Bloom filter discards non-matching n-grams before
   the shuffle.
3. Build candidate passages, merging an item's seed hits at similar offsets within a document.
4. Verify each passage against its item with Smith-Waterman alignment.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    bit_or,
    col,
    collect_list,
    count,
    count_if,
    expr,
    greatest,
    inline,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    shiftrightunsigned,
    struct,
    zeroifnull,
)

from tickshelf.llm.frames import (
    Materializer,
    join_doc_results,
    select_texts_with_id,
    scratch_tables,
    unique_column_name,
    spread_join,
)
from tickshelf.llm.words import (
    ALPHANUMERIC,
    Words,
    to_list_array,
    map_chunks,
    chunk_slices,
    ngram_hashes,
    as_int64,
    split_batches,
)
from tickshelf.plans.sharing import checkpoint

_MATCH, _MISMATCH, _GAP = 2, -1, -1

# Width, in words, of the length buckets used to batch pairs for vectorized alignment.
_LENGTH_BUCKET_WIDTH = 8
# Maximum offset shift, in words, that insertions and deletions may cause between adjacent seeds.
_MAX_ALIGNMENT_DRIFT = 12
# Maximum number of 64-bit cells in the Bloom filter (32 MB).
_MAX_BLOOM_FILTER_CELLS = 1 << 22


@dataclass(frozen=True)
class ContaminationConfig:
    """Thresholds for matching a passage to a test item.

    An alignment scores +1 per matching word and -1/2 per substitution, insertion or deletion.

    Attributes:
        min_similarity: Minimum score as a fraction of the item's length.
        min_words: Minimum absolute score, also required. Shorter items must match in full.
        enough_words: Score that always counts as a match, regardless of item length.
        seed_words: Seed n-gram length. A match needs at least this many consecutive matching words,
            so shorter items cannot be detected.
    """

    min_similarity: float = 0.5
    min_words: int = 7
    enough_words: int = 13
    seed_words: int = 3

    def __post_init__(self) -> None:
        if self.seed_words < 1 or not 0 < self.min_similarity <= 1:
            raise ValueError(
                "Use seeds of at least one word and a similarity in (0, 1]"
            )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Find all (document, test item) pairs where the document contains the item.

    Documents and items with null ids are skipped, and null or empty texts never match. Texts are
    never truncated, and duplicate rows count once. Other columns are ignored. The result is empty
    if either input is empty.

    Args:
        items: ``item_id`` and ``text``. Distinct texts that share an id are matched separately.

    Returns:
        ``doc_id``, ``item_id``, and the best alignment's ``similarity`` (1 for an exact copy) and
        ``end_word`` (exclusive end position in the document). Ties go to the later passage.
    """
    texts = select_texts_with_id(docs)
    with scratch_tables(docs.sparkSession) as materialize:
        items = (
            items.filter(col("item_id").isNotNull())
            .select("item_id", "text")
            .distinct()
        )
        items = materialize(items.withColumn("item", monotonically_increasing_id()))
        item_ngrams = materialize(
            _extract_ngrams(items.select("item", "text"), config.seed_words)
        )
        hits = materialize(
            _extract_ngrams(texts, config.seed_words, _build_bloom_filter(item_ngrams))
        )
        counts = materialize(hits.groupBy("gram").agg(count("*").alias("n_rows")))
        seed_hits = spread_join(
            hits, _build_seeds(item_ngrams), ["gram"], counts=counts
        )
        passages = materialize(_find_candidate_passages(seed_hits, config.seed_words))
        return checkpoint(
            _select_best_matches(
                _align_passages(passages, texts, items, materialize), config
            )
        )


def mark_contaminated(
    docs: DataFrame,
    items: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Add ``contaminated``, ``n_items``, and the ``item_id`` and ``similarity`` of the best match.

    Ties go to the smallest ``item_id``. Both match columns are null for clean documents. Other
    columns pass through unless a result column of the same name overwrites them.
    """
    best_match = F.min(
        struct((-col("similarity")).alias("rank"), "item_id", "similarity")
    )
    leaks = find_leaks(docs, items, config).groupBy("doc_id")
    leaks = checkpoint(leaks.agg(count("*").alias("n_items"), best_match.alias("best")))
    leak_col = unique_column_name(docs, "leak")
    leak = col(leak_col)
    result_columns = {
        "contaminated": leak.isNotNull(),
        "n_items": zeroifnull(leak.n_items),
        "item_id": leak.best.item_id,
        "similarity": leak.best.similarity,
    }
    return (
        join_doc_results(docs, leaks, leak_col)
        .withColumns(result_columns)
        .drop(leak_col)
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the documents flagged by ``find_leaks`` and return the rest unchanged."""
    contaminated_ids = find_leaks(docs, items, config).select("doc_id").distinct()
    return join_doc_results(
        docs, contaminated_ids, unique_column_name(docs, "leak"), "left_anti"
    )


def smith_waterman(
    item: np.ndarray, passage: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the score of the best local alignment and its end position in ``passage``.

    2D inputs are aligned column by column, giving one score and end position per column.
    """
    row, best_scores = np.zeros((2, len(passage) + 1, *passage.shape[1:]), np.int32)
    gap_penalties = _GAP * np.indices(row.shape, np.int32)[0]
    for word in item:
        diagonal = (
            row[:-1] + (passage == word) * np.int32(_MATCH - _MISMATCH) + _MISMATCH
        )
        row[1:] = np.maximum(np.maximum(diagonal, row[1:] + _GAP), 0)
        # With a linear gap penalty, horizontal moves reduce to a cumulative maximum.
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        np.maximum(best_scores, row, out=best_scores)
    return best_scores.max(axis=0), best_scores.argmax(axis=0)


def _align_pairs(items: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Return each pair's alignment score and end position, batching pairs of similar length."""
    buckets = defaultdict(list)
    for i, (item, passage) in enumerate(zip(items, passages)):
        buckets[
            len(item) // _LENGTH_BUCKET_WIDTH, len(passage) // _LENGTH_BUCKET_WIDTH
        ].append(i)
    results = np.zeros((2, len(items)), np.int64)
    for bucket in buckets.values():
        for chunk in chunk_slices(
            np.array([items[i].nbytes + passages[i].nbytes for i in bucket])
        ):
            indices = bucket[chunk]
            # The two padding values never match, so they do not affect scores or end positions.
            results[:, indices] = smith_waterman(
                _to_padded_matrix(items[indices], padding=0),
                _to_padded_matrix(passages[indices], padding=1),
            )
    return results


def _to_padded_matrix(sequences: np.ndarray, padding: int) -> np.ndarray:
    lengths = np.array([len(sequence) for sequence in sequences])
    matrix = np.full((lengths.max(), len(sequences)), padding, np.int64)
    matrix.T[np.arange(len(matrix)) < lengths[:, None]] = np.concatenate(sequences)
    return matrix


def _tokenize(texts: pa.Array) -> Words:
    # Treat each character as a word in scripts that are written without spaces.
    pattern = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])|[^\x00-\x7F\p{L}\p{M}\p{N}]"
    return Words.of(
        pc.replace_substring_regex(pc.utf8_lower(texts), pattern, r" \1 "), ALPHANUMERIC
    )


def _word_hashes(text_col: str) -> Column:
    def hash_chunk(texts: pa.Array) -> pa.Array:
        words = _tokenize(texts)
        return to_list_array(as_int64(words.hashes()), words.bounds)

    @arrow_udf("array<long>")
    def hash_words(texts: pa.Array) -> pa.Array:
        return map_chunks(hash_chunk, texts)

    return hash_words(text_col)


def _build_bloom_filter(ngrams: DataFrame) -> np.ndarray:
    """Build a size-bounded Bloom filter in Spark, setting two bits of one cell per n-gram."""
    n_cells = min(1 << ngrams.count().bit_length(), _MAX_BLOOM_FILTER_CELLS)
    cell = shiftrightunsigned("gram", 12).bitwiseAND(n_cells - 1).alias("cell")
    bits = expr(
        "shiftleft(1L, int(gram & 63)) | shiftleft(1L, int(shiftright(gram, 6) & 63))"
    )
    merged = ngrams.groupBy(cell).agg(bit_or(bits).alias("bits")).toArrow()
    bloom_filter = np.zeros(n_cells, np.int64)
    bloom_filter[merged["cell"].to_numpy()] = merged["bits"].to_numpy()
    return bloom_filter


def _might_contain(bloom_filter: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
    bits = bloom_filter[ngrams >> 12 & len(bloom_filter) - 1]
    return (bits >> (ngrams & 63) & bits >> (ngrams >> 6 & 63) & 1).astype(np.bool_)


def _extract_ngrams(
    texts: DataFrame, n: int, bloom_filter: np.ndarray | None = None
) -> DataFrame:
    """Return each n-gram's id (first column), ``position`` and ``gram``, optionally prefiltered."""
    id_col = texts.columns[0]
    filter_bc = texts.sparkSession.sparkContext.broadcast(
        np.full(1, -1) if bloom_filter is None else bloom_filter
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = _tokenize(batch["text"])
            ngrams = as_int64(ngram_hashes(words.hashes(), n))
            hits = np.flatnonzero(_might_contain(filter_bc.value, ngrams))
            row_idx = np.searchsorted(words.bounds, hits, "right") - 1
            in_bounds = hits + n <= words.bounds[row_idx + 1]
            hits = hits[in_bounds]
            row_idx = row_idx[in_bounds]
            columns = [
                batch[id_col].take(row_idx),
                hits - words.bounds[row_idx],
                ngrams[hits],
            ]
            yield pa.record_batch(columns, [id_col, "position", "gram"])

    return texts.mapInArrow(scan, f"{id_col} long, position long, gram long")


def _build_seeds(item_ngrams: DataFrame) -> DataFrame:
    """Return each item's n-grams with their ``item_position`` and the item's n-gram count."""
    ngram_count = count("*").over(Window.partitionBy("item")).alias("n_grams")
    return item_ngrams.select(
        "gram", "item", col("position").alias("item_position"), ngram_count
    )


def _find_candidate_passages(seed_hits: DataFrame, seed_words: int) -> DataFrame:
    """Return the ``start`` and ``end`` word positions of passages that may contain an item."""
    offset = col("offset")
    offset_window = Window.partitionBy("doc_id", "item").orderBy("offset")
    return (
        seed_hits.withColumn("offset", col("position") - col("item_position"))
        .withColumn(
            "is_apart",
            offset - lag("offset").over(offset_window) > _MAX_ALIGNMENT_DRIFT,
        )
        .withColumn("passage", count_if("is_apart").over(offset_window))
        .groupBy("doc_id", "item", "passage", "n_grams")
        .agg(
            greatest(F.min(offset) - _MAX_ALIGNMENT_DRIFT, lit(0)).alias("start"),
            (F.max(offset) + col("n_grams") + seed_words + _MAX_ALIGNMENT_DRIFT).alias(
                "end"
            ),
        )
        .select("doc_id", "item", "start", "end")
    )


def _align_passages(
    passages: DataFrame, texts: DataFrame, items: DataFrame, materialize: Materializer
) -> DataFrame:
    @arrow_udf("score long, end long")
    def align(item_words: pa.Array, passage_words: pa.Array) -> pa.Array:
        results = _align_pairs(
            item_words.to_numpy(False), passage_words.to_numpy(False)
        )
        return pa.StructArray.from_arrays(list(results), ["score", "end"])

    start = col("start").cast("int")
    end = col("end").cast("int")
    passage_list = collect_list(struct("item", "start", "end")).alias("passages")
    excerpts = (
        join_doc_results(
            texts,
            materialize(passages.groupBy("doc_id").agg(passage_list)),
            "wanted",
            "inner",
        )
        .select("doc_id", "wanted.passages", _word_hashes("text").alias("all_words"))
        .select("doc_id", "all_words", inline("passages"))
        .withColumn("words", F.slice("all_words", start + 1, end - start))
        .drop("all_words")
    )
    item_words = items.select(
        "item", "item_id", _word_hashes("text").alias("item_words")
    )
    passage_counts = passages.groupBy("item").agg(count("*").alias("n_rows"))
    aligned = spread_join(excerpts, item_words, ["item"], counts=passage_counts).select(
        *("doc_id", "item_id", "start"),
        array_size("item_words").alias("item_length"),
        align("item_words", "words").alias("alignment"),
    )
    return materialize(aligned)


def _select_best_matches(aligned: DataFrame, config: ContaminationConfig) -> DataFrame:
    score = col("alignment.score") / _MATCH
    length = col("item_length")
    base_threshold = greatest(length * config.min_similarity, lit(config.min_words))
    result = struct(
        (score / length).alias("similarity"),
        (col("start") + col("alignment.end")).alias("end_word"),
    )
    return (
        aligned.filter(score >= least(base_threshold, length, lit(config.enough_words)))
        .groupBy("doc_id", "item_id")
        .agg(F.max(result).alias("best"))
        .select("doc_id", "item_id", "best.*")
    )
