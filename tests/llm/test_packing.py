"""Test token ids against the reference tokenizer, and sequence packing against naive first-fit."""

from collections import defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chunkyard.llm import packing, queries, tokens
from tests.llm.corpora import make_corpus, make_edge_case_documents, generate_text
from tests.support import assert_same_rows

FRAGMENTS = [
    *" \n\t\x0b\x1c\x85 .,!?'$7aZéΣİǰJ̌́日😀\x00",
    "'s",
    "<|endoftext|>",
    "the",
]


@cache
def encoders(name):
    tokenizer_json = Path(tokens.vocabulary_path(name)).read_text(encoding="utf-8")
    return Tokenizer.from_str(tokenizer_json), tokens.TextEncoder(tokenizer_json)


def reference_token_ids(text, name=queries.PACKING_VOCABULARY):
    return encoders(name)[0].encode(text or "", add_special_tokens=False).ids


def packed(spark, rows, num_partitions=3, **choices):
    docs = make_corpus(spark, rows)
    vocab_path = tokens.vocabulary_path(queries.PACKING_VOCABULARY)
    return packing.pack_documents(
        docs.repartition(num_partitions), vocab_path, 2, **choices
    )


@pytest.mark.parametrize("name", [queries.PACKING_VOCABULARY, "byte_bpe_50k.json"])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=4)
)
def test_cached_encoding_matches_reference_tokenizer(name, texts):
    ids, bounds = encoders(name)[1](pa.array(texts))
    expected = [reference_token_ids(text, name) for text in texts]
    assert [part.tolist() for part in np.split(ids, bounds[1:-1])] == expected


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_WORDS", 3)
    for text in ("One two, three four.", "Four five six seven", "two"):
        ids, _ = encoders(queries.PACKING_VOCABULARY)[1](pa.array([text]))
        assert ids.tolist() == reference_token_ids(text)


@given(st.lists(st.integers(1, 10), max_size=40))
def test_first_fit_picks_first_bin_with_capacity(sizes):
    bin_loads, expected = [0] * len(sizes), []
    for size in sizes:
        bin_index = next(i for i, load in enumerate(bin_loads) if load + size <= 10)
        expected.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += size
    assert packing.first_fit(sizes, 10) == expected


def test_edge_case_tokens_are_packed_exactly_once_without_gaps(spark):
    rows = make_edge_case_documents()
    pieces = packed(spark, rows, group_bytes=500_000).collect()
    expected = [
        (doc_id, start, len(ids), np.array(ids[start : start + 4096], "<u4").tobytes())
        for doc_id, ids in (
            (doc_id, reference_token_ids(text) + [2]) for doc_id, text in rows
        )
        for start in range(0, len(ids), 4096)
    ]
    assert_same_rows(
        [(p.doc_id, p.start, p.doc_tokens, bytes(p.ids)) for p in pieces], expected
    )
    seq_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == seq_lengths[
            piece.sequence_id
        ] and 4 * piece.length == len(piece.ids)
        seq_lengths[piece.sequence_id] += piece.length
    assert max(seq_lengths.values()) == 4096


def test_sample_documents_need_little_padding(spark, sample_lake):
    pieces = queries.packed_sequences(spark, sample_lake).collect()
    assert sum(p.length for p in pieces) > 0.99 * 4096 * len(
        {p.sequence_id for p in pieces}
    )


def test_packing_depends_on_seed_but_not_partitioning(spark):
    rows = [(n, generate_text(n, n % 9)) for n in range(200)]
    options = {"sequence_length": 32, "group_bytes": 3000}
    baseline = set(packed(spark, rows, 1, **options).collect())
    assert baseline == set(packed(spark, rows, 4, **options).collect())
    assert baseline != set(packed(spark, rows, 1, seed=1, **options).collect())


def test_duplicate_rows_are_distributed_across_groups(spark):
    pieces = packed(spark, [(1, "same")] * 400, 1, group_bytes=3000).collect()
    assert (
        len(pieces) == 400 and len({piece.sequence_id >> 32 for piece in pieces}) >= 8
    )


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    pieces = packed(
        spark, [(1, "a b c d"), (2, "e f g"), (3, None)], 1, sequence_length=8
    )
    sequences = (
        packing.assemble_sequences(pieces, 9, 8).orderBy("sequence_id").collect()
    )
    assert [
        (row.offsets, np.frombuffer(row.ids, "<u4").tolist()) for row in sequences
    ] == [
        ([0, 5], [*reference_token_ids("a b c d"), 2, 2, 9, 9]),
        ([0], [*reference_token_ids("e f g"), 2]),
    ]


def test_empty_table(spark):
    assert packed(spark, []).isEmpty()
