"""Text fingerprints based on content-defined chunking, for measuring containment between texts.

Chunk boundaries depend only on the bytes just before them, so an insertion affects only nearby
chunks. Boundaries come from a gear hash with normalised chunking (Xia et al., "FastCDC", 2016):
the cut condition is stricter below the normal size and looser above it, which keeps sizes even.

A fingerprint is the sorted set of a text's chunks. Each chunk is encoded as one integer holding a
52-bit digest and the chunk's length in bytes, which serves as its weight.

Edge cases: null text is treated as empty and has an empty fingerprint. Identical texts have
identical fingerprints. Texts are never truncated, and empty input produces empty output.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_join,
    coalesce,
    col,
    explode_outer,
    lit,
    lpad,
    min_by,
    size,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from chunkyard.llm.arrays import (
    GOLDEN_RATIO_64,
    flatten_bytes,
    list_array,
    mix64,
    find_run_starts,
    hash_spans,
)
from chunkyard.llm.corpus import documents, make_sliced_udf, stored, sanitize_text
from chunkyard.operators.joins import lookup_join
from chunkyard.scratch import new_scratch_path

_LENGTH_MASK = 0xFFF
GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64) * GOLDEN_RATIO_64).astype(
    np.uint32
)


@dataclass(frozen=True)
class Chunker:
    """FastCDC chunker. Sizes are in bytes; ``normalisation`` is the cut threshold's bit shift."""

    min_bytes: int = 16
    normal_bytes: int = 64
    max_bytes: int = 256
    normalisation: int = 1

    def __post_init__(self):
        if (
            not 0
            < self.min_bytes
            <= self.normal_bytes
            <= self.max_bytes
            <= _LENGTH_MASK
        ):
            raise ValueError(
                f"chunk sizes must ascend from 1 to at most {_LENGTH_MASK}"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Compute the fingerprint of a text as an array of longs."""
        return make_sliced_udf(self._fingerprints, "array<long>")(sanitize_text(text))

    def borders(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the start offset of each chunk, followed by the end offset of the last."""
        hashes = _gear_hashes(data, offsets)
        threshold = 2**32 // self.normal_bytes
        find_strict = (hashes < threshold >> self.normalisation).tobytes().find
        find_loose = (hashes < threshold << self.normalisation).tobytes().find
        boundaries = [0]
        for start, end in pairwise(offsets.tolist()):
            while start < end:
                normal_end = start + self.normal_bytes - 1
                max_end = min(start + self.max_bytes, end)
                strict_cut = (
                    find_strict(1, start + self.min_bytes - 1, min(normal_end, end)) + 1
                )
                start = strict_cut or find_loose(1, normal_end, max_end) + 1 or max_end
                boundaries.append(start)
        return np.array(boundaries)

    def _fingerprints(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(texts)
        boundaries = self.borders(data, offsets)
        digests = hash_spans(data, boundaries[:-1], boundaries[1:]).view(np.int64)
        chunks = digests & ~_LENGTH_MASK | np.diff(boundaries)
        row_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        chunks = chunks[np.lexsort((chunks, row_indices))]
        distinct_indices = find_run_starts(row_indices, chunks)
        list_offsets = np.searchsorted(
            row_indices[distinct_indices], np.arange(len(offsets))
        )
        return list_array(chunks[distinct_indices], list_offsets)


def weight(fingerprint: Column) -> Column:
    """Return the total size in bytes of a fingerprint's distinct chunks."""
    zero = lit(0).cast("long")
    return aggregate(fingerprint, zero, lambda acc, chunk: acc + _chunk_length(chunk))


def containment(query: Column, reference: Column) -> Column:
    """Return the byte-weighted fraction of ``query``'s chunks that also occur in ``reference``.

    An empty text is considered contained only in another empty text.
    """
    ratio = try_divide(weight(array_intersect(query, reference)), weight(query))
    return coalesce(ratio, (size(reference) == 0).cast("double"))


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Encode a fingerprint as a string with 16 hexadecimal digits per chunk."""
    return array_join(
        transform(fingerprint, lambda chunk: lpad(F.hex(chunk), 16, "0")), ""
    )


def find_earlier_sources(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Compute each document's overlap with earlier documents and identify its largest source.

    Each chunk is attributed to the smallest id containing it, which avoids pairwise comparisons.
    ``seen_share`` is the fraction of bytes attributed to other documents. ``source_id`` is the top
    contributor (ties go to the smaller id) and ``source_share`` is its fraction. With no overlap,
    the shares are 0 and ``source_id`` is null. Rows with the same id count as one document, as do
    all rows with a null id, which are ordered last.
    """
    scratch_dir = new_scratch_path(docs.sparkSession, "chunks")
    fingerprints = documents(docs).select(
        "doc_id", chunker.fingerprint("text").alias("all")
    )
    chunks = stored(fingerprints, scratch_dir).select(
        "doc_id", explode_outer("all").alias("chunk")
    )
    owners = stored(
        chunks.groupBy("chunk").agg(F.min("doc_id").alias("owner")), scratch_dir
    )
    bytes_by_owner = lookup_join(chunks, owners, "chunk").groupBy("doc_id", "owner")
    bytes_by_owner = bytes_by_owner.agg(
        F.sum(_chunk_length(col("chunk"))).alias("bytes")
    )
    overlap_bytes = when(~col("owner").eqNullSafe(col("doc_id")), col("bytes"))
    sort_key = when(overlap_bytes.isNotNull(), struct(-overlap_bytes, "owner"))
    return bytes_by_owner.groupBy("doc_id").agg(
        zeroifnull(F.sum(overlap_bytes) / F.sum("bytes")).alias("seen_share"),
        min_by("owner", sort_key).alias("source_id"),
        zeroifnull(F.max(overlap_bytes) / F.sum("bytes")).alias("source_share"),
    )


def _chunk_length(chunk: Column) -> Column:
    return chunk.bitwiseAND(_LENGTH_MASK)


def _gear_hashes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the rolling ``hash = (hash << 1) + gear[byte]`` at each byte, resetting per text."""
    hashes = GEAR_TABLE[data]
    for shift in (1, 2, 4, 8, 16):
        hashes[shift:] += hashes[:-shift] << shift
    needs_reset = (offsets[:-1] > 0) & (np.diff(offsets) > 0)
    starts = offsets[:-1][needs_reset, None]
    ends = offsets[1:][needs_reset, None]
    steps = np.arange(31, dtype=np.uint32)
    in_bounds = starts + steps < ends
    hashes[(starts + steps)[in_bounds]] -= (hashes[starts - 1] << steps + 1)[in_bounds]
    return hashes
