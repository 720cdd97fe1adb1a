"""Word shingle sets stored in flat arrays, and the signatures used to generate candidate pairs.

Implements the scheme from Deng, Li, Wen and Feng, "An Efficient Partition Based Method for Exact
Set Similarity Joins" (2015). See ``jaccard_join`` for how it is used.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa

from tickshelf.llm.words import (
    Words,
    ngram_hashes,
    mix64,
    counts_to_offsets,
    ragged_indices,
    as_int64,
)

_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class ShingleSets:
    """A batch of 64-bit shingle hash sets: set ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, width: int) -> Self:
        """Build each text's set of ``width``-word shingles. Shorter non-empty texts yield one."""
        words = Words.of(texts)
        hashes, word_counts = words.hashes(), words.counts
        ngrams = np.zeros_like(hashes)
        ngrams[: max(0, len(hashes) - width + 1)] = ngram_hashes(hashes, width)
        for short_row in np.flatnonzero((word_counts > 0) & (word_counts < width)):
            first, end = words.bounds[short_row : short_row + 2].tolist()
            ngrams[first] = ngram_hashes(hashes[first:end], end - first)[0]

        sizes = np.maximum(word_counts - width + 1, word_counts > 0)
        set_idx, position = ragged_indices(sizes)
        values = ngrams[words.bounds[set_idx] + position]
        for start, end in pairwise(counts_to_offsets(sizes).tolist()):
            values[start:end].sort()
        is_first = (position == 0) | (values != np.roll(values, 1))
        return cls(
            values[is_first],
            counts_to_offsets(np.bincount(set_idx[is_first], minlength=len(sizes))),
        )

    @classmethod
    def of_lists(cls, lists: pa.Array) -> Self:
        """Build the sets from an Arrow list array of shingle hashes."""
        sizes = lists.value_lengths().to_numpy()
        return cls(lists.flatten().to_numpy().view(np.uint64), counts_to_offsets(sizes))

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.bounds)

    def select(self, mask: np.ndarray) -> Self:
        """Return the sets selected by a boolean mask."""
        return type(self)(
            self.values[np.repeat(mask, self.sizes)],
            counts_to_offsets(self.sizes[mask]),
        )

    def digests(self) -> pa.Array:
        """Return a 16-byte digest per set. Equal sets have equal digests."""
        prefix_sums = np.zeros((len(self.values) + 1, 2), np.uint64)
        np.cumsum(self.values, out=prefix_sums[1:, 0])
        np.cumsum(mix64(self.values), out=prefix_sums[1:, 1])
        sums = np.diff(prefix_sums[self.bounds], axis=0)
        return pa.array([row.tobytes() for row in sums], pa.binary())

    def overlaps(self, other: Self) -> np.ndarray:
        """Return the matrix of pairwise intersection sizes between these sets and ``other``."""
        common = np.intersect1d(
            _sorted_unique(self.values), _sorted_unique(other.values), True
        )
        overlaps = np.zeros((len(self.sizes), len(other.sizes)), np.int64)
        chunk_size = max(1, _MATRIX_CELLS // max(1, *overlaps.shape))
        for left, right in zip(
            self._incidence(common, chunk_size), other._incidence(common, chunk_size)
        ):
            overlaps += (left @ right.T).astype(np.int64)
        return overlaps

    def _incidence(self, shingles: np.ndarray, chunk_size: int) -> Iterator[np.ndarray]:
        """Yield the set-by-shingle incidence matrix in column chunks. ``shingles`` must be sorted."""
        if not len(shingles):
            return
        column = np.minimum(np.searchsorted(shingles, self.values), len(shingles) - 1)
        is_present = shingles[column] == self.values
        row = ragged_indices(self.sizes)[0][is_present]
        column = column[is_present]
        for start in range(0, len(shingles), chunk_size):
            matrix = np.zeros(
                (len(self.sizes), min(chunk_size, len(shingles) - start)), np.float32
            )
            in_chunk = (column >= start) & (column < start + chunk_size)
            matrix[row[in_chunk], column[in_chunk] - start] = 1
            yield matrix


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return np.delete(
        sorted_values, np.flatnonzero(sorted_values[1:] == sorted_values[:-1])
    )


@dataclass(frozen=True)
class PigeonholePartitioner:
    """Partitions the shingle hash space into segments for a Jaccard similarity threshold.

    Sets are bucketed by size into bands, each identified by its maximum size. A set is *resident*
    in its own band, and also probes the band below if a matching set could be that small. Each
    band has slightly more segments than the maximum symmetric difference of a matching pair in it.
    """

    threshold: Fraction

    def links(
        self, overlaps: np.ndarray, sizes: np.ndarray, other_sizes: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the pairs that meet the threshold, using exact integer arithmetic."""
        unions = sizes[:, None] + other_sizes[None, :] - overlaps
        return (
            overlaps * self.threshold.denominator >= unions * self.threshold.numerator
        )

    def signatures(
        self, sets: ShingleSets, *, whole: bool
    ) -> Iterator[dict[str, np.ndarray]]:
        """Generate signature columns for each set's subset in every segment of its bands.

        Args:
            whole: If true, hash the full subsets. Otherwise hash their 1-deletion variants, each
                of which omits one shingle.

        Yields:
            ``row`` (the set index), ``band``, ``resident``, ``segment``, ``signature``, and
            ``spare``: how many lookups, out of two per segment, the set may skip in that band.
        """
        bands = self.bands()
        min_match_size = -(
            -sets.sizes * self.threshold.numerator // self.threshold.denominator
        )
        own_band, min_band = (
            bands[np.searchsorted(bands, size)] for size in (sets.sizes, min_match_size)
        )
        for resident, mask, band in (
            (True, sets.sizes > 0, own_band),
            (False, min_band < own_band, min_band),
        ):
            selected, band = sets.select(mask), band[mask]
            segment_counts = self._segment_counts(band)
            set_idx, segment, signature = _subset_signatures(
                selected, band, segment_counts, whole
            )
            spare = (
                2 * segment_counts
                - self._differences_to_smaller(selected.sizes, band)
                - 1
            )
            yield {
                "row": np.flatnonzero(mask)[set_idx],
                "band": band[set_idx],
                "resident": np.full(len(set_idx), resident),
                "segment": segment,
                "signature": as_int64(signature),
                "spare": spare[set_idx],
            }

    def bands(self) -> np.ndarray:
        """Return the maximum set size of each band. Matching sets are at most one band apart."""
        growth_factor = max(Fraction(3, 2), 1 / self.threshold)
        bands = [4]
        while bands[-1] < 1 << 31:
            bands.append(int(bands[-1] * growth_factor) + 1)
        return np.array(bands)

    def _segment_counts(self, band: np.ndarray) -> np.ndarray:
        num, denom = self.threshold.as_integer_ratio()
        max_differences = band * (denom - num) // num
        return max_differences + max_differences // 8 + 2

    def _differences_to_smaller(
        self, sizes: np.ndarray, band: np.ndarray
    ) -> np.ndarray:
        num, denom = self.threshold.as_integer_ratio()
        return (sizes + np.minimum(sizes, band)) * (denom - num) // (denom + num)


def _subset_signatures(
    sets: ShingleSets, band: np.ndarray, segment_counts: np.ndarray, whole: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    # A signature is a sum of hashes, so omitting a shingle takes a single subtraction.
    set_idx, segment = ragged_indices(segment_counts)
    sums = mix64(mix64(band.astype(np.uint64))[set_idx] + segment.astype(np.uint64))
    high_bits = as_int64(sets.values >> np.uint64(33))
    subset_idx = np.repeat(counts_to_offsets(segment_counts)[:-1], sets.sizes)
    subset_idx += high_bits * np.repeat(segment_counts, sets.sizes) >> 31
    np.add.at(sums, subset_idx, sets.values)
    if whole:
        return set_idx, segment, sums
    return set_idx[subset_idx], segment[subset_idx], sums[subset_idx] - sets.values
