"""Batch tokenization using a ``tokenizers`` file, with token ids cached per distinct word."""

import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from chunkyard.llm.arrays import (
    binary_array,
    flatten_bytes,
    list_array,
    counts_to_offsets,
)

# A task clears its word cache once it exceeds this many entries.
CACHED_WORDS = 1_000_000

_TEXTS_PER_CALL = 200
_CLOSING_MARKS = ".,;:!?"

# Per-word encoding is enabled only if this text and its parts encode to the same token ids.
_PROBE = "It's  a\ttest,\n of 12 words.;:!?\r\n"
_PROBE_PARTS = ["It's", "a", "test", ",", "of", "12", "words", ".;:!?"]


def vocabulary_path(name: str) -> str:
    """Return the path to ``name`` under the ``TOKENIZER_DIR`` environment variable's directory."""
    return str(Path(os.environ["TOKENIZER_DIR"], name))


class TextEncoder:
    """Encodes texts to the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    If the tokenizer uses an end-of-word suffix and drops whitespace, words can be encoded
    independently, so their ids are cached. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core, and each extra thread's cache would never be freed.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        probe_ids, *part_ids = self._encode([_PROBE, *_PROBE_PARTS]).to_pylist()
        self._by_word = bool(suffix) and probe_ids == list(chain(*part_ids))
        if self._by_word:
            vocabulary = self._tokenizer.get_vocab().items()
            self._end_ids = [
                token_id for token, token_id in vocabulary if token.endswith(suffix)
            ]
            self._forget()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each text's offset into it."""
        if not self._by_word:
            encoded = self._encode(texts.to_pylist())
            return encoded.values.to_numpy(), encoded.offsets.to_numpy()
        words = pc.ascii_split_whitespace(texts)
        distinct = words.values.dictionary_encode()
        word_parts = _split_trailing_punctuation(
            distinct.dictionary
        ).dictionary_encode()
        encoded = self._remembered(word_parts.dictionary).take(word_parts.indices)
        encoded = list_array(encoded.values, encoded.offsets.to_numpy()[::2]).take(
            distinct.indices
        )
        return (
            encoded.values.to_numpy(),
            encoded.offsets.to_numpy()[words.offsets.to_numpy()],
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.int32())
        )

    def _remembered(self, words: pa.Array) -> pa.Array:
        if len(self._words) > CACHED_WORDS:
            self._forget()
        word_indices = pc.index_in(self._words, words).fill_null(len(words)).to_numpy()
        cache_indices = np.full(len(words) + 1, -1)
        cache_indices[word_indices] = np.arange(len(word_indices))
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        is_alpha = pc.utf8_is_alpha(words.take(misses)).to_numpy(zero_copy_only=False)
        for mask, encode in (is_alpha, self._encode_joined), (~is_alpha, self._encode):
            new_words = words.take(misses[mask])
            cache_indices[misses[mask]] = len(self._words) + np.arange(len(new_words))
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, encode(new_words.to_pylist())])
        return self._ids.take(cache_indices[:-1])

    def _encode_joined(self, words: list[str]) -> pa.Array:
        """Encode alphabetic words as joined text (twice as fast) and split at end-of-word ids."""
        ids = self._encode([" ".join(batch) for batch in _batch_texts(words)]).values
        ends = np.flatnonzero(np.isin(ids.to_numpy(), self._end_ids)) + 1
        if len(ends) != len(words):
            return self._encode(words)
        return list_array(ids, np.append(0, ends))

    def _encode(self, texts: list[str]) -> pa.Array:
        ids = [
            encoding.ids
            for batch in _batch_texts(texts)
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]
        return list_array(
            np.fromiter(chain(*ids), np.int32), counts_to_offsets(list(map(len, ids)))
        )


def _batch_texts(texts: list[str]) -> list[list[str]]:
    return [
        texts[i : i + _TEXTS_PER_CALL] for i in range(0, len(texts), _TEXTS_PER_CALL)
    ]


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each word into a stem and trailing punctuation, or else itself and an empty string.

    Words are split only after an ASCII letter, since Unicode versions disagree about other letters.
    """
    data, offsets = flatten_bytes(words)
    stems = pc.ascii_rtrim(words, _CLOSING_MARKS)
    can_split = pc.ascii_is_alpha(pc.utf8_slice_codeunits(stems, -1))
    split_offsets = (
        offsets[:-1] + pc.binary_length(pc.if_else(can_split, stems, words)).to_numpy()
    )
    part_offsets = np.insert(offsets, np.arange(1, len(offsets)), split_offsets)
    return binary_array(data, part_offsets).view(pa.string())
