"""Test the batch array helpers against pure Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from chunkyard.llm import arrays
from tests.llm.corpora import words

TEXTS = st.lists(st.text(" \n\x0b\x00\x1fabé😀", max_size=30), max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_split_words_respects_text_boundaries_and_hashes_without_collisions(texts):
    split = arrays.split_words(
        *arrays.flatten_bytes(pa.array(["skipped", *texts], pa.string())[1:])
    )
    actual = [
        split.data[a:b].tobytes().decode() for a, b in zip(split.starts, split.ends)
    ]
    assert [actual[a:b] for a, b in zip(split.bounds, split.bounds[1:])] == list(
        map(words, texts)
    )
    hashes = split.hashes().tolist()
    assert len(set(zip(actual, hashes))) == len(set(actual)) == len(set(hashes))


@settings(deadline=None)
@given(st.lists(st.integers(1, 3), max_size=40), st.integers(1, 12))
def test_sliding_reduce_aggregates_each_window(values, width):
    numbers = arrays.mix64(np.array(values, np.uint64))
    windows = [tuple(numbers[i : i + width]) for i in range(len(values) - width + 1)]
    assert arrays.sliding_reduce(numbers, width, np.minimum).tolist() == list(
        map(min, windows)
    )
    hashes = arrays.sliding_reduce(numbers, width, arrays.chained).tolist()
    assert len(set(zip(windows, hashes))) == len(set(windows)) == len(set(hashes))


def test_iter_slices_batches_by_size_without_splitting_values():
    values = pa.array(["aa", "b", "", "c" * 9, "d", "ee", "f"])
    batches = [
        values[batch_slice].to_pylist() for batch_slice in arrays.iter_slices(values, 3)
    ]
    assert batches == [["aa", "b", ""], ["c" * 9], ["d", "ee"], ["f"]]
