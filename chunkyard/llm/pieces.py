"""SentencePiece encoding with subword sampling, and lossless decoding.

The possible segmentations of a text form a lattice. Forward filtering sums their probabilities up
to each position, and backward sampling then draws one in proportion to its probability (Kudo,
"Subword Regularization", 2018). Each random value is a hash of the seed, row key and position, so
results are deterministic across clusters and task retries.

Pieces never cross word boundaries, so the forward pass runs once per distinct word in a batch and
sampling runs once per occurrence. Text is not normalised, and out-of-vocabulary characters use
byte fallback, so decoding reproduces the input exactly.

Edge cases: a null text or id list returns null, and an empty one returns an empty result. Null keys
are treated like any other key, and rows with the same key and text get the same pieces. Texts are
never truncated. Control ids decode to an empty string, and invalid UTF-8 decodes to U+FFFD.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, make_valid_utf8, when, xxhash64
from sentencepiece import SentencePieceProcessor

from chunkyard.llm.arrays import (
    GOLDEN_RATIO_64,
    binary_array,
    flatten_bytes,
    list_array,
    mix64,
    concat_ranges,
    iter_slices,
)
from chunkyard.llm.corpus import make_sliced_udf, sanitize_text

# All words in a batch are processed in lockstep, one byte at a time. Longer words are split at this
# length so that text without spaces does not stall the batch. Pieces never cross a split.
MAX_WORD_BYTES = 4096

_SPACE_MARKER = "▁"

# Low enough that a byte fallback piece is sampled only when no other segmentation exists.
_BYTE_LOG_WEIGHT = -1e4


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary of each piece's bytes (``spells``) and log weight; control ids have no bytes.

    A lattice uses about 100 times the memory of its words, so it is built for at most
    ``lattice_bytes`` of input at a time, regardless of text length. This does not affect sampling.
    """

    spells: list[bytes]
    log_weights: np.ndarray
    lattice_bytes: int = 3 << 19

    @classmethod
    def load(cls, model_file: str, alpha: float = 0.5) -> "PieceModel":
        """Load a model with byte fallback. A lower ``alpha`` makes rare segmentations more likely.

        Unigram model scores are log probabilities. BPE model scores are only merge ranks, so they
        are converted to probabilities using Zipf's law.
        """
        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        is_byte = np.array([model.is_byte(piece_id) for piece_id in ids])
        if is_byte.sum() != 256:
            raise ValueError("lossless encoding needs a model with byte fallback")
        piece_bytes = [_piece_to_bytes(model, piece_id) for piece_id in ids]
        scores = np.array([model.get_score(piece_id) for piece_id in ids])
        if (scores == scores.round()).all():
            frequency = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
            scores = np.log(frequency / frequency.sum())
        return cls(piece_bytes, np.where(is_byte, _BYTE_LOG_WEIGHT, alpha * scores))

    def encode(self, text: Column, key: Column, seed: int = 0) -> Column:
        """Sample a segmentation of ``text`` and return its piece ids."""
        sample_udf = make_sliced_udf(self._sample, "array<int>")
        return when(
            text.isNotNull(), sample_udf(sanitize_text(text), xxhash64(lit(seed), key))
        )

    def decode(self, ids: Column) -> Column:
        """Decode piece ids back to text."""
        piece_bytes = pa.array(self.spells, pa.binary())

        def decode_batch(id_lists: pa.Array) -> pa.Array:
            offsets = id_lists.offsets.to_numpy()
            parts = list_array(
                piece_bytes.take(id_lists.flatten()).fill_null(b""),
                offsets - offsets[0],
            )
            joined = pc.binary_join(parts, pa.scalar(b""))
            without_prefix = pc.binary_slice(joined, 1, 2**31)
            joined = pc.if_else(pc.starts_with(joined, " "), without_prefix, joined)
            return pc.if_else(id_lists.is_valid(), joined, None)

        return make_valid_utf8(arrow_udf(decode_batch, "binary")(ids).cast("string"))

    @cached_property
    def _trie(self) -> tuple[pd.Index, np.ndarray]:
        """Trie edges and node piece ids; edge n (key ``256 * node + byte``) leads to node n + 1."""
        edges, piece_by_node = {}, {}
        for piece_id in np.argsort(self.log_weights, kind="stable").tolist():
            node = 0
            for byte in self.spells[piece_id]:
                node = edges.setdefault(256 * node + byte, len(edges) + 1)
            piece_by_node[node] = piece_id
        node_piece_ids = [piece_by_node.get(node, -1) for node in range(len(edges) + 1)]
        return pd.Index(list(edges)), np.array(node_piece_ids, np.int32)

    def _lattice(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Build the lattice: ``[i, k]`` is the (k + 1)-byte piece ending at byte i, or -1."""
        edges, node_piece_ids = self._trie
        word_ends = np.repeat(offsets[1:], np.diff(offsets))
        positions = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        columns = []
        while len(positions):
            nodes = edges.get_indexer(256 * nodes + data[positions]) + 1
            positions = positions[nodes > 0]
            nodes = nodes[nodes > 0]
            columns.append(np.full(len(data), -1, np.int32))
            columns[-1][positions] = node_piece_ids[nodes]
            has_next = positions + 1 < word_ends[positions]
            positions = positions[has_next] + 1
            nodes = nodes[has_next]
        return np.stack(columns, axis=1)

    def _filter_forward(self, lattice: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute CDFs: ``[i, k]`` is P(the piece ending at byte i has at most k + 1 bytes)."""
        log_weights = np.append(self.log_weights, -np.inf)
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths)
        starts = offsets[longest_first]
        lengths = lengths[longest_first]
        cdf = np.ones(lattice.shape, np.float32)
        log_totals = np.zeros((1, len(starts)))
        for step, num_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            positions = starts[:num_active] + step
            log_totals = log_totals[: lattice.shape[1], :num_active]
            scores = log_totals + log_weights[lattice[positions, : len(log_totals)].T]
            max_scores = scores.max(axis=0)
            cum_weights = np.exp(scores - max_scores).cumsum(axis=0)
            cdf[positions, : len(cum_weights)] = (cum_weights / cum_weights[-1]).T
            log_totals = np.vstack([max_scores + np.log(cum_weights[-1]), log_totals])
        return cdf

    def _sample(self, texts: pa.Array, keys: pa.Array) -> pa.Array:
        data, offsets, word_offsets = _pretokenize(texts)
        sampled_ids = np.full(len(data), -1, np.int32)
        all_words = binary_array(data, word_offsets)
        for chunk in iter_slices(all_words, self.lattice_bytes):
            words = all_words[chunk].dictionary_encode()
            dict_data, dict_offsets = flatten_bytes(words.dictionary)
            lattice = self._lattice(dict_data, dict_offsets)
            cdf = self._filter_forward(lattice, dict_offsets)

            starts = word_offsets[:-1][chunk]
            positions = word_offsets[1:][chunk] - 1
            rows = np.searchsorted(offsets, starts, "right") - 1
            seeds = (
                keys.to_numpy().view(np.uint64)[rows]
                - offsets[rows].view(np.uint64) * GOLDEN_RATIO_64
            )
            shift = dict_offsets[words.indices.to_numpy()] - starts
            while len(positions):
                draws = mix64(
                    seeds + positions.view(np.uint64) * GOLDEN_RATIO_64
                ) >> np.uint64(40)
                draws = draws.astype(np.float32) / 2**24
                length_indices = (cdf[positions + shift] > draws[:, None]).argmax(
                    axis=1
                )
                sampled_ids[positions] = lattice[positions + shift, length_indices]
                positions = positions - length_indices - 1
                active = np.flatnonzero(positions >= starts)
                starts = starts[active]
                positions = positions[active]
                seeds = seeds[active]
                shift = shift[active]
        piece_ends = np.flatnonzero(sampled_ids >= 0)
        return list_array(sampled_ids[piece_ends], np.searchsorted(piece_ends, offsets))


def encode_documents(docs: DataFrame, model: PieceModel, seed: int = 0) -> DataFrame:
    """Return ``doc_id`` and ``ids``, seeded by the id and ``seed``; vary the seed per epoch."""
    return docs.select(
        "doc_id", model.encode(col("text"), col("doc_id"), seed).alias("ids")
    )


def _piece_to_bytes(model: SentencePieceProcessor, piece_id: int) -> bytes:
    piece = model.id_to_piece(piece_id)
    if model.is_byte(piece_id):
        return bytes.fromhex(piece[3:5])
    if (
        model.is_control(piece_id)
        or model.is_unknown(piece_id)
        or model.is_unused(piece_id)
    ):
        return b""
    return piece.replace(_SPACE_MARKER, " ").encode()


def _pretokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Prefix non-empty texts with a space and return the bytes, text offsets and word offsets."""
    data, offsets = flatten_bytes(texts)
    has_text = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][has_text], 0x20)
    offsets = offsets + np.append(0, np.cumsum(has_text))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == 0x20) & (data[:-1] != 0x20)
    is_boundary[offsets] = True
    is_boundary[_find_long_word_splits(data, np.flatnonzero(is_boundary))] = True
    return data, offsets, np.flatnonzero(is_boundary)


def _find_long_word_splits(data: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
    """Return a split offset every ``MAX_WORD_BYTES`` of a word, aligned to a character start."""
    counts = (np.diff(word_offsets) - 1) // MAX_WORD_BYTES
    splits = np.repeat(word_offsets[:-1], counts) + MAX_WORD_BYTES * concat_ranges(
        np.ones_like(counts), counts
    )
    while (is_continuation := data[splits] >> 6 == 0b10).any():
        splits -= is_continuation
    return splits
