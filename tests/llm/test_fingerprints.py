"""Test content-defined chunking against a byte-by-byte reference, and check containment scores."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from chunkyard.llm import fingerprints
from chunkyard.llm.arrays import flatten_bytes
from chunkyard.llm.fingerprints import (
    Chunker,
    containment,
    find_earlier_sources,
    weight,
)
from tests.llm.corpora import make_corpus, make_edge_case_documents, generate_text
from tests.support import create_df


def chunk_sizes(data: bytes, chunker: Chunker) -> list[int]:
    sizes, size, gear_hash = [], 0, 0
    for byte in data:
        size = size + 1
        gear_hash = (2 * gear_hash + int(fingerprints.GEAR_TABLE[byte])) % 2**32
        cut_prob = (0.5 if size < chunker.normal_bytes else 2) / chunker.normal_bytes
        if size == chunker.max_bytes or (
            size >= chunker.min_bytes and gear_hash < cut_prob * 2**32
        ):
            sizes, size = [*sizes, size], 0
    return sizes + [size] * (size > 0)


@settings(deadline=None)
@given(st.lists(st.binary(max_size=120), max_size=5))
def test_chunk_boundaries_match_rolling_gear_hash(texts):
    chunker = Chunker(2, 8, 20)
    bounds = chunker.borders(*flatten_bytes(pa.array(texts, pa.binary())))
    assert np.diff(bounds).tolist() == [
        n for text in texts for n in chunk_sizes(text, chunker)
    ]


def test_containment_is_shift_resistant_and_proportional_to_overlap(spark):
    text = generate_text(1, 3000)
    other = generate_text(2, 3000)
    cases = [
        (text, text, 1.0),
        (text, f"{other} {text} {other}", 1.0),
        (text, "x" + text[: len(text) // 2] + other, 0.5),
        (text, other, 0.0),
        (None, "", 1.0),
        ("", text, 0.0),
        (text, None, 0.0),
    ]
    pairs = create_df(spark, cases, "part string, whole string, expected double")
    score_col = containment(
        Chunker().fingerprint("part"), Chunker().fingerprint("whole")
    )
    for actual, expected in pairs.select(score_col, "expected").collect():
        assert actual == pytest.approx(expected, abs=0.02)


def test_edge_case_texts_are_fully_chunked_regardless_of_batching(spark):
    fingerprinted = make_corpus(spark, make_edge_case_documents()).withColumn(
        "print", Chunker().fingerprint("text")
    )
    result = fingerprinted.select(
        "doc_id", "text", weight(col("print")), fingerprints.fingerprint_to_hex("print")
    )
    rows = result.collect()
    assert all(
        size == len((text or "").encode())
        for doc_id, text, size, _ in rows
        if doc_id != 7
    )
    single_partition = make_corpus(spark, make_edge_case_documents()).repartition(1)
    recomputed = single_partition.select(
        "text", fingerprints.fingerprint_to_hex(Chunker().fingerprint("text"))
    ).collect()
    assert set(map(tuple, recomputed)) == {(row[1], row[3]) for row in rows}


def test_finds_main_earlier_source_of_each_document(spark):
    first = generate_text(1, 3000)
    second = generate_text(2, 1000)
    rows = [
        (1, first),
        (2, second),
        (3, f"{second} {first}"),
        (None, second),
        (4, None),
    ]
    actual = {
        row[0]: row[1:]
        for row in find_earlier_sources(make_corpus(spark, rows)).collect()
    }
    assert actual[1] == actual[2] == actual[4] == (0.0, None, 0.0)
    assert actual[3] == pytest.approx((1.0, 1, 0.75), abs=0.02)
    assert actual[None] == (1.0, 2, 1.0)
    assert find_earlier_sources(make_corpus(spark, [])).isEmpty()


def test_rejects_invalid_chunk_sizes():
    with pytest.raises(ValueError):
        Chunker(min_bytes=100, normal_bytes=64)
