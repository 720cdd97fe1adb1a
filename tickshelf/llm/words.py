"""Vectorized word tokenization and hashing for batches of texts."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickshelf.llm.text import WHITESPACE

# Lookup tables indicating whether each byte value is part of a word.
NON_WHITESPACE = bytes(chr(byte) not in WHITESPACE for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

_CHUNK_BYTES = 1 << 19
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, with words indexed consecutively across the batch.

    Attributes:
        data: Concatenated UTF-8 texts, each followed by a space, plus trailing padding.
        text_starts: Byte offset of each text in ``data``, then the offset past the last separator.
        starts: Start offset of each word in ``data``.
        ends: Exclusive end offset of each word.
        bounds: Index of each text's first word, followed by the total word count.
    """

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: bytes = NON_WHITESPACE) -> Self:
        """Tokenize texts into runs of bytes flagged in ``word_bytes``, treating nulls as empty."""
        delimited = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", " "
        )
        text_starts = counts_to_offsets(pc.binary_length(delimited).to_numpy())
        data = delimited.buffers()[2][: text_starts[-1]].to_pybytes() + b" " * 8
        word_mask = np.frombuffer(data.translate(word_bytes), np.bool_)
        edges = np.flatnonzero(np.diff(word_mask, prepend=False))
        starts = edges[0::2].copy()
        ends = edges[1::2].copy()
        return cls(
            data, text_starts, starts, ends, np.searchsorted(starts, text_starts)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        uint64_view = np.ndarray((len(self.data) - 7,), "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )

        long_words = np.flatnonzero(lengths > 8)
        segment_idx, block_idx = ragged_indices((lengths[long_words] - 1) // 8)
        word_idx = long_words[segment_idx]
        offsets = 8 * (block_idx + 1)
        tail_blocks = uint64_view[self.starts[word_idx] + offsets]
        tail_blocks &= _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        np.add.at(
            hashes, word_idx, mix64(mix64(tail_blocks) + offsets.astype(np.uint64))
        )
        return mix64(hashes + lengths.astype(np.uint64) * _GOLDEN_GAMMA)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def ngram_hashes(hashes: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Hash every n-gram of length ``width``, including those that cross text boundaries."""
    for step in doubling_steps(width):
        hashes = mix64(
            hashes[:-step] * _GOLDEN_GAMMA
            + hashes[step:]
            + np.uint64(step + (seed << 32))
        )
    return hashes


def doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that grow a window from one element to ``width`` by repeated doubling."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        yield step
        covered += step


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def ragged_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given segment lengths, return each element's segment index and position in that segment."""
    segment_idx = np.repeat(np.arange(len(counts)), counts)
    return segment_idx, np.arange(len(segment_idx)) - np.repeat(
        counts_to_offsets(counts)[:-1], counts
    )


def as_int64(hashes: np.ndarray) -> np.ndarray:
    """Reinterpret hashes as signed 64-bit integers to match Spark's BIGINT."""
    return hashes.view(np.int64)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per pair of consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def chunk_slices(sizes: np.ndarray) -> Iterator[slice]:
    """Return slices that chunk rows by byte size to keep intermediate arrays small."""
    chunk_ids = counts_to_offsets(sizes)[:-1] // _CHUNK_BYTES
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(sizes)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def text_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Apply ``chunk_slices`` to the byte lengths of a text column."""
    return chunk_slices(pc.binary_length(texts).fill_null(0).to_numpy())


def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks by the byte size of their ``text`` column."""
    return (
        batch[chunk] for batch in batches for chunk in text_chunk_slices(batch["text"])
    )


def map_chunks(
    func: Callable[..., pa.Array], texts: pa.Array, *other_columns: pa.Array
) -> pa.Array:
    """Apply ``func`` to the columns in chunks sized by ``texts`` and concatenate the results."""
    columns = (texts, *other_columns)
    results = [
        func(*(column[chunk] for column in columns))
        for chunk in text_chunk_slices(texts)
    ]
    return pa.concat_arrays(results)
