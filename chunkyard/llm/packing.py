"""Pack tokenised documents into fixed-length sequences with little padding.

A document is split only if it exceeds the sequence length. The pieces are hash-partitioned into
groups of bounded size, and each group is bin-packed independently with first-fit decreasing. A
tournament tree over the sequences' remaining capacity finds the first fit in logarithmic time.

Edge cases: a null or empty text produces only the end token. Duplicate rows are packed separately,
and null ids stay null. Empty input produces empty output.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    repeat,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from chunkyard.llm.arrays import (
    binary_array,
    flatten_bytes,
    counts_to_offsets,
    concat_ranges,
)
from chunkyard.llm.corpus import documents, limit_arrow_batch_size, text_bytes
from chunkyard.llm.tokens import TextEncoder

SEQUENCE_LENGTH = 4096
GROUP_BYTES = 4 << 20

_ROW_BYTES = 64
_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


class TournamentTree:
    """Tracks remaining capacity per bin; each internal node stores the maximum of its subtree."""

    def __init__(self, num_bins: int, capacity: int):
        self._capacity = capacity
        self._first_leaf = 1 << max(num_bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._first_leaf)

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin that fits it and return the bin index and offset."""
        remaining, node = self._room, 1
        if remaining[node] < size:
            raise ValueError(f"no bin has room for {size}")
        while node < self._first_leaf:
            node = 2 * node + (remaining[2 * node] < size)
        placement = node - self._first_leaf, self._capacity - remaining[node]
        remaining[node] -= size
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return placement


def first_fit(sizes: Sequence[int], capacity: int) -> list[tuple[int, int]]:
    """Pack items in the given order and return the bin index and offset of each."""
    tree = TournamentTree(len(sizes), capacity)
    return [tree.place(size) for size in sizes]


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    group_bytes: int = GROUP_BYTES,
    seed: int = 0,
) -> DataFrame:
    """Tokenise each text, append ``eos_id``, and pack its pieces into sequences.

    Returns one row per piece: ``doc_id``; ``start`` and ``length`` within the document's
    ``doc_tokens``; ``ids`` as little-endian uint32 values; and ``offset`` within ``sequence_id``.
    Each group holds about ``group_bytes`` of text and leaves about one sequence partially filled.
    The output is deterministic for a given ``seed``, regardless of input partitioning.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    max_token_id = max(eos_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    shuffle_dtype = np.min_scalar_type(max_token_id)

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or TextEncoder(tokenizer_json)
            ids, doc_offsets = encoder(batch["text"])
            ids = np.insert(ids.astype(shuffle_dtype), doc_offsets[1:], eos_id)
            yield _split_into_pieces(
                batch, ids, np.diff(doc_offsets).astype(np.int64) + 1, sequence_length
            )
        # Python workers are reused, so release the encoder's word cache explicitly.
        del encoder
        pa.default_memory_pool().release_unused()

    def pack_group(pieces: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("draw", "ascending"),
            ("start", "ascending"),
        ]
        pieces = pieces.sort_by(sort_keys)
        bins, offsets = np.array(
            first_fit(pieces["length"].to_pylist(), sequence_length)
        ).T
        data, byte_offsets = flatten_bytes(pieces["ids"].combine_chunks())
        ids = data.view(shuffle_dtype).astype("<u4")
        return pa.table(
            {name: pieces[name] for name in ("doc_id", "start", "length", "doc_tokens")}
            | {"ids": binary_array(ids, byte_offsets // shuffle_dtype.itemsize * 4)}
            | {
                "sequence_id": pieces["group"].to_numpy() << 32 | bins,
                "offset": offsets,
            }
        )

    num_groups = max(1, math.ceil(text_bytes(docs, _ROW_BYTES) / group_bytes))
    texts = documents(docs).withColumn("draw", xxhash64(lit(seed), "doc_id", "text"))
    pieces = texts.mapInArrow(encode_and_split, f"{_PIECE_SCHEMA}, draw long")
    pieces_with_group = pieces.withColumn(
        "group", pmod(xxhash64("draw", "start"), lit(num_groups))
    )
    return pieces_with_group.groupBy("group").applyInArrow(
        pack_group, f"{_PIECE_SCHEMA}, sequence_id long, offset long"
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return each sequence's ``ids``, non-padding token count and piece ``offsets``.

    A sequence is padded to ``sequence_length`` unless its length is already a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    num_tokens = col("n_tokens")
    pad_length = when(bit_count(num_tokens) == 1, 0).otherwise(
        sequence_length - num_tokens
    )
    padding = unhex(
        repeat(lit(pad_id.to_bytes(4, "little").hex()), pad_length.cast("int"))
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        concat(ids, padding).alias("ids"),
    )


def _split_into_pieces(
    batch: pa.RecordBatch, ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // max_length)
    row_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * max_length
    lengths = np.minimum(doc_lengths[row_indices] - starts, max_length)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(row_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_lengths[row_indices],
            "ids": binary_array(ids, counts_to_offsets(lengths) * ids.itemsize),
            "draw": _salt_duplicates(batch["draw"].to_pylist())[row_indices],
        }
    )


def _salt_duplicates(row_hashes: list[int]) -> np.ndarray:
    """Salt the hashes of duplicate rows so they are not all assigned to the same group."""
    occurrences, salted = Counter(), []
    for row_hash in row_hashes:
        salted.append(row_hash ^ occurrences[row_hash])
        occurrences[row_hash] += 1
    return np.array(salted, np.int64)
