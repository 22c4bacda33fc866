"""Text shingling and one-permutation MinHash sketches with LSH banding.

A single hash of each shingle determines both its bin and its value (Li, Owen and Zhang, "One
Permutation Hashing", 2012). Each empty bin copies the first non-empty bin in its own random probe
sequence (Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing", 2017).
"""

import hashlib
import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from chunkyard.llm.arrays import (
    GOLDEN_RATIO_64,
    chained,
    flatten_bytes,
    list_array,
    mix64,
    counts_to_offsets,
    concat_ranges,
    find_run_starts,
    sliding_reduce,
    split_words,
)
from chunkyard.llm.corpus import map_slices

# Target probability that a pair exactly at the threshold shares no bucket, and the bin budget.
FALSE_NEGATIVE_RATE = 1e-6
SKETCH_BINS = 300


@dataclass(frozen=True)
class MinHash:
    """Converts texts to shingle sets and MinHash sketches.

    Texts are ASCII-lowercased and split on ASCII whitespace. A set holds the 64-bit hashes of all
    n-grams of ``shingle_words`` words; a shorter text yields one shingle, and a text without words
    yields none. Two sets with Jaccard similarity ``s`` share no bucket with probability about
    ``(1 - s ** band_bins) ** bands``; :meth:`for_threshold` chooses both parameters.
    """

    shingle_words: int = 5
    bands: int = 36
    band_bins: int = 7

    @classmethod
    def for_threshold(cls, min_percent: int, shingle_words: int = 5) -> "MinHash":
        """Choose LSH bands that stay within ``FALSE_NEGATIVE_RATE`` at ``min_percent`` similarity.

        Longer bands yield fewer false positives, but more of them are needed. This picks the longest
        that fit in ``SKETCH_BINS``; a very low threshold gets as many single-bin bands as it needs.
        """
        if not 0 < min_percent <= 100:
            raise ValueError("min_percent must be above 0 and at most 100")

        def count_required_bands(band_bins: int) -> int:
            collision_prob = (min_percent / 100) ** band_bins
            return (
                math.ceil(math.log(FALSE_NEGATIVE_RATE, 1 - collision_prob))
                if collision_prob < 1
                else 1
            )

        band_bins = 1
        while (band_bins + 1) * count_required_bands(band_bins + 1) <= SKETCH_BINS:
            band_bins += 1
        return cls(shingle_words, count_required_bands(band_bins), band_bins)

    def sketches(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, the set's ``digest`` and LSH ``buckets`` per row."""
        schema = "doc_id long, n_shingles long, digest binary, buckets array<long>"
        return map_slices(docs, self._sketch_columns, schema)

    def sets(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, the set's ``digest`` and the sorted ``shingles`` per row."""
        schema = "doc_id long, digest binary, shingles array<long>"
        return map_slices(docs, self._set_columns, schema)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct shingle hashes of each text in ascending order."""
        words = split_words(*flatten_bytes(pc.ascii_lower(texts)))
        word_counts = np.diff(words.bounds)
        bounds = counts_to_offsets(np.maximum(word_counts, self.shingle_words))
        padded = np.zeros(bounds[-1], np.uint64)
        padded[concat_ranges(bounds[:-1], word_counts)] = words.hashes()
        shingles = sliding_reduce(padded, self.shingle_words, chained).view(np.int64)
        sizes = np.where(word_counts > 0, np.diff(bounds) - self.shingle_words + 1, 0)
        sorted_shingles = (
            np.sort(shingles[start : start + size])
            for start, size in zip(bounds, sizes)
        )
        return [hashes[find_run_starts(hashes)] for hashes in sorted_shingles]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum hash per bin of a sorted, non-empty set, densifying empty bins."""
        num_bins = self.bands * self.band_bins
        bins = ((shingles >> 32) + 2**31) * num_bins >> 32
        bin_starts = find_run_starts(bins)
        min_hashes = np.zeros(num_bins, np.int64)
        min_hashes[bins[bin_starts]] = shingles[bin_starts]
        return min_hashes[self._probe_times[bins[bin_starts]].min(axis=0) % num_bins]

    @cached_property
    def _probe_times(self) -> np.ndarray:
        """Probe order: ``[j, i]`` is ``attempt * num_bins + j`` for bin i's attempt at bin j."""
        num_bins = self.bands * self.band_bins
        random_keys = mix64(
            np.arange(1, num_bins * num_bins + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        ).reshape(num_bins, -1)
        np.fill_diagonal(random_keys, 0)
        attempts = random_keys.argsort(axis=0).argsort(axis=0)
        return (attempts * num_bins + np.arange(num_bins)[:, None]).astype(np.int32)

    def _sketch_columns(self, batch: pa.RecordBatch) -> list:
        sets = self.shingle_sets(batch["text"])
        sizes = np.array([len(shingles) for shingles in sets])
        signatures = np.array(
            [self.signature(shingles) for shingles in sets if len(shingles)], np.int64
        )
        bands = signatures.view(np.uint64).reshape(-1, self.bands, self.band_bins)
        buckets = np.arange(self.bands, dtype=np.uint64)
        for row in range(self.band_bins):
            buckets = chained(buckets, bands[:, :, row])
        buckets = list_array(
            buckets.view(np.int64).ravel(), counts_to_offsets(self.bands * (sizes > 0))
        )
        return [batch["doc_id"], sizes, _hash_shingle_sets(sets), buckets]

    def _set_columns(self, batch: pa.RecordBatch) -> list:
        sets = self.shingle_sets(batch["text"])
        shingles = list_array(
            np.concatenate(sets), counts_to_offsets([len(hashes) for hashes in sets])
        )
        return [batch["doc_id"], _hash_shingle_sets(sets), shingles]


def _hash_shingle_sets(sets: list[np.ndarray]) -> list[bytes]:
    return [hashlib.blake2b(shingles, digest_size=16).digest() for shingles in sets]
