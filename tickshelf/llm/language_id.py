"""Language identification using multinomial naive Bayes over hashed character n-grams.

Features are n-grams of the lowercased text, with each run of non-letters collapsed to one space.
Training counts them over all labelled texts. Only the aggregated counts are collected to the
driver, and their number is bounded by the model size, which is validated first.

Scoring includes a background class with a uniform n-gram distribution. Without it, any long text
would be assigned to a trained language with full confidence, regardless of its script.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, struct

from tickshelf.llm.frames import unique_column_name
from tickshelf.llm.words import map_chunks, counts_to_offsets, split_batches

UNDETERMINED = "und"

_SPACE, _MARK, _LETTER = 0, 1, 2
_SLICE_CHARS = 1 << 16
# Prior odds that a text is in none of the trained languages.
_BACKGROUND_ODDS = 0.01


@dataclass(frozen=True)
class FeatureConfig:
    """Configuration for hashed character n-gram features.

    Attributes:
        orders: N-gram lengths to extract.
        bits: Hash width. N-grams are hashed into ``2 ** bits`` buckets.
    """

    orders: tuple[int, ...] = (2, 3, 4)
    bits: int = 17

    def of(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the sparse text-by-bucket feature matrix in chunks of bounded size.

        Args:
            code_points: Concatenated code points of a batch of texts.
            offsets: Start offset of each text, followed by the end offset of the last one.

        Yields:
            The bucket indices of a chunk's n-grams in order, and the n-gram count per text.
        """
        for start in range(0, len(code_points), _SLICE_CHARS):
            chunk = code_points[start : start + _SLICE_CHARS + max(self.orders) - 1]
            hashes = np.ones(min(len(chunk), _SLICE_CHARS), np.uint32)
            for order in range(1, max(self.orders) + 1):
                last_chars = chunk[order - 1 : order - 1 + _SLICE_CHARS]
                hashes = (hashes[: len(last_chars)] ^ last_chars) * np.uint32(
                    0x9E3779B1
                )
                if order in self.orders:
                    crossings = (
                        offsets[1:, None] - start - np.arange(1, order)
                    ).ravel()
                    crossings = np.unique(
                        crossings[(crossings >= 0) & (crossings < len(hashes))]
                    )
                    ends = np.clip(offsets - start, 0, len(hashes))
                    buckets = np.delete(hashes >> np.uint32(32 - self.bits), crossings)
                    yield buckets.astype(np.intp), np.diff(
                        ends - np.searchsorted(crossings, ends)
                    )


@dataclass(frozen=True)
class LanguageModel:
    """Trained model with a log prior and a row of per-bucket ``log_likelihoods`` per language."""

    features: FeatureConfig
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray


def train_language_model(
    docs: DataFrame,
    features: FeatureConfig = FeatureConfig(),
    *,
    smoothing: float = 0.01,
    max_model_bytes: int = 128 << 20,
) -> LanguageModel:
    """Train a model on rows with a non-null ``lang`` and at least one letter in ``text``.

    Duplicate rows are counted each time they occur. If no rows qualify, the model has no languages.

    Args:
        smoothing: Fraction of each language's probability mass spread uniformly over all buckets.
            Using a fraction smooths all languages equally, regardless of training data size.
        max_model_bytes: Size limit for the likelihood matrix. Larger models are rejected because
            every executor must hold the matrix in memory.
    """
    labelled_df = docs.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    labelled_df = labelled_df.select("lang", "text")
    n_buckets = 1 << features.bits
    max_langs = max_model_bytes // (4 * n_buckets)
    doc_counts = dict(sorted(labelled_df.groupBy("lang").count().take(max_langs + 1)))
    if len(doc_counts) > max_langs:
        raise ValueError(
            f"More than {max_langs} languages: use fewer bits or raise max_model_bytes"
        )
    languages = tuple(doc_counts)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(languages) * n_buckets, np.int64)
        for batch in split_batches(batches):
            labels = pc.index_in(
                batch["lang"], pa.array(languages, pa.string())
            ).to_numpy()
            code_points, offsets, _ = _normalize_code_points(batch["text"])
            for buckets, ngram_counts in features.of(code_points, offsets):
                np.add.at(
                    totals, buckets + np.repeat(labels * n_buckets, ngram_counts), 1
                )
        cells = np.flatnonzero(totals)
        yield pa.record_batch({"cell": cells, "n": totals[cells]})

    partial_counts_df = labelled_df.mapInArrow(count_ngrams, "cell long, n long")
    total_counts = (
        partial_counts_df.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    )
    counts = np.zeros((len(languages), n_buckets))
    counts.flat[total_counts["cell"].to_numpy()] = total_counts["n"].to_numpy()
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return LanguageModel(
        features,
        languages,
        np.log(
            np.array([doc_counts[lang] for lang in languages])
            / max(1, sum(doc_counts.values()))
        ),
        np.log((1 - smoothing) * frequencies + smoothing / n_buckets).astype(
            np.float32
        ),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns, computed from ``text`` alone without a shuffle.

    The score is the predicted language's posterior probability. Overlapping n-grams are highly
    correlated, so the log-likelihood is divided by the number of n-grams covering each character.
    Gibberish and unknown scripts get the closest language with a score near 0, but an unknown
    language may be misclassified as a trained one with similar spelling. Ties go to the language
    that sorts first.

    Null texts and texts without letters get ``und`` with a score of 0, as do all texts if the model
    has no languages. Each row is scored independently on its full text, including duplicates and
    rows with a null id. Other columns pass through unless they collide with an output column.
    Empty input produces empty output.
    """
    features = model.features
    log_priors = model.log_priors
    labels = pa.array([*model.languages, UNDETERMINED])
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.log_likelihoods)

    def predict_chunk(texts: pa.Array) -> pa.Array:
        code_points, offsets, has_letter = _normalize_code_points(texts)
        # Log-likelihood ratio of each language against the background class, per text.
        log_ratios = np.zeros((len(log_priors), len(texts)))
        for buckets, ngram_counts in features.of(code_points, offsets):
            log_ratios += ngram_counts * np.log(1 << features.bits)
            rows = np.flatnonzero(ngram_counts)
            starts = counts_to_offsets(ngram_counts)[rows]
            for sums, weights in zip(log_ratios, broadcast_weights.value):
                sums[rows] += np.add.reduceat(
                    weights.take(buckets), starts, dtype=np.float64
                )

        best_index = np.full(len(texts), len(log_priors))
        score = np.zeros(len(texts))
        if len(log_priors):
            log_odds = (log_ratios / sum(features.orders) + log_priors[:, None])[
                :, has_letter
            ]
            best_index[has_letter] = log_odds.argmax(axis=0)
            log_total = np.logaddexp.reduce(
                log_odds, axis=0, initial=np.log(_BACKGROUND_ODDS)
            )
            score[has_letter] = np.exp(log_odds.max(axis=0) - log_total)
        return pa.StructArray.from_arrays(
            [labels.take(best_index), score], ["lang_pred", "score"]
        )

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return map_chunks(predict_chunk, texts)

    prediction_col = unique_column_name(docs, "found")
    return (
        docs.withColumn(prediction_col, predict("text"))
        .withColumns(
            {name: col(prediction_col)[name] for name in ("lang_pred", "score")}
        )
        .drop(prediction_col)
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, *, min_score: float = 0.5
) -> DataFrame:
    """Return the documents with a language score of at least ``min_score``, unchanged.

    Texts without letters are always dropped. If the model has no languages, all others are kept.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    scored_df = identify_languages(docs.select("text", struct("*").alias("row")), model)
    # Use a single predicate on the prediction so that Spark evaluates the UDF only once.
    return scored_df.filter(
        col("score") >= max(min_score, np.finfo(float).tiny)
    ).select("row.*")


def _normalize_code_points(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return normalized code points, text offsets and a mask of the texts containing a letter."""
    lowered = pc.utf8_lower(texts.cast(pa.string()).fill_null(""))
    padded = pc.binary_join_element_wise("", lowered, "", " ")
    offsets = counts_to_offsets(pc.utf8_length(padded).to_numpy())
    code_points = np.frombuffer(
        "".join(padded.to_pylist()).encode("utf-32-le"), np.uint32
    )

    charset = np.union1d(np.arange(256), code_points[code_points > 255]).astype(
        np.int64
    )
    lookup = np.zeros(charset[-1] + 1, np.uint8)
    by_category = {"L": _LETTER, "M": _MARK}
    lookup[charset] = [
        by_category.get(unicodedata.category(chr(x))[0], _SPACE) for x in charset
    ]
    char_classes = lookup.take(code_points)

    in_word = char_classes != _SPACE
    keep_mask = in_word | np.roll(in_word, 1)
    keep_mask[offsets[:-1]] = True
    dropped = np.flatnonzero(~keep_mask)
    has_letter = np.maximum.reduceat(char_classes, offsets[:-1]) == _LETTER
    return (
        (code_points * in_word)[keep_mask],
        offsets - np.searchsorted(dropped, offsets),
        has_letter,
    )
