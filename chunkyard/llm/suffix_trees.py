"""A word-level generalised suffix tree, built as independent subtrees that each fit in memory.

Suffixes are partitioned by variable-length prefixes, as in Mansour et al., "ERA: Efficient Serial
and Parallel Suffix Tree Construction for Very Long Strings" (VLDB 2011): a prefix shared by too
many suffixes is extended one word at a time. A subtree is stored as its sorted leaves plus a
longest common prefix (LCP) array; its internal nodes are the LCP intervals. Paths are truncated at
the target depth, since all suffixes under a node at that depth already count as duplicates.

A word's symbol is its 64-bit hash. A suffix is encoded as a row of 64-bit integers: its path, with
one hash per step of a few words, followed by two integers for its position in the corpus. These act
as its end marker and make the earliest suffix the first leaf of its node. A suffix starts at every
word, so multi-word steps merge only shallow nodes; the deep nodes match the single-word tree.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from chunkyard.llm.arrays import (
    chained,
    flatten_bytes,
    list_array,
    find_run_starts,
    sliding_reduce,
    find_window_starts,
)
from chunkyard.llm.corpus import map_slices, get_shuffle_partitions, stored

# Prefixes are hashed into at most MAX_BINS bins, with several prefixes per bin. Every task needs
# the extended prefixes, and this caps them at 2 * MAX_BINS * PREFIXES_PER_BIN per prefix length.
MAX_BINS = 1024
PREFIXES_PER_BIN = 4

# Words per path step. Larger values shrink the encoded suffixes without changing the repeats found.
STEP_WORDS = 4

_SIGN = np.uint64(1 << 63)
_MARKER_SYMBOLS = 2


@dataclass(frozen=True)
class PrefixPlan:
    """A partitioning plan that assigns each suffix to a subtree group.

    ``extended[n]`` holds the hashes of the prefixes of ``n + 1`` words that are too frequent to be
    partition keys. If bins would be too large even with ``MAX_BINS`` of them, each is split into
    ``fan_out`` groups by the hash of the full-depth prefix.
    """

    depth: int
    extended: list[np.ndarray]
    bins: int
    fan_out: int
    shuffled_bytes: int

    def prefixes(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the hash of each suffix's shortest prefix that is not too frequent."""
        prefixes = symbols[starts]
        active = np.arange(len(starts))
        for length, frequent in enumerate(self.extended, 1):
            active = active[np.isin(prefixes[active], frequent)]
            prefixes[active] = chained(
                prefixes[active], symbols[starts[active] + length]
            )
        return prefixes

    def groups(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return each suffix's group; those with the same first ``depth`` words share a group."""
        hashes = sliding_reduce(symbols, self.depth, chained)[starts]
        groups = (
            self.prefixes(symbols, starts) % self.bins * self.fan_out
            + hashes % self.fan_out
        )
        return groups.view(np.int64)


def plan_prefixes(
    passages: DataFrame, depth: int, group_suffixes: int, scratch_dir: str
) -> PrefixPlan:
    """Count prefixes of all lengths in one pass and build a plan that extends the frequent ones.

    Each slice counts its distinct paths, since only those are shuffled, and reports prefixes that
    reach half the allowed share. Unreported counts sum to less than half of that share overall, so
    a prefix that exceeds the full share is always detected.
    """
    n_suffixes = (
        passages.agg(F.sum(expr("length(symbols) DIV 8") - depth + 1)).first()[0] or 0
    )
    n_partitions = get_shuffle_partitions(passages.sparkSession)
    n_groups = max(math.ceil(n_suffixes / group_suffixes), 2 * n_partitions)
    n_bins = min(n_groups, MAX_BINS)
    share = 0.5 / (n_bins * PREFIXES_PER_BIN)
    count_fn = partial(_count_frequent_prefixes, depth=depth, share=share)
    counts = map_slices(
        passages, count_fn, "words long, prefix long, paths long", "symbols"
    )
    counts = stored(
        counts.groupBy("words", "prefix").agg(F.sum("paths").alias("paths")),
        scratch_dir,
    )
    n_paths = sum(row.paths for row in counts.filter("words = 0").collect())
    frequent = counts.filter(col("paths") >= share * n_paths).collect()
    lengths, prefixes, _ = np.array(frequent, np.int64).reshape(-1, 3).T
    extended = [
        prefixes[lengths == length].view(np.uint64) for length in range(1, depth)
    ]
    shuffled_bytes = n_paths * 8 * _suffix_width(depth)
    return PrefixPlan(
        depth, extended, n_bins, math.ceil(n_groups / n_bins), shuffled_bytes
    )


def find_duplicate_suffixes(
    passages: DataFrame, plan: PrefixPlan, passes: int, scratch_dir: str
) -> DataFrame:
    """Return ``rank, variant, starts`` for suffixes that match an earlier one to the plan's depth.

    ``passages`` has the document sort keys ``rank`` and ``variant``, and the ``symbols`` beginning
    at word index ``start``. Groups are built over several ``passes`` so that only some of the
    suffixes are on disk at a time. Each slice is deduplicated locally and shuffles full paths only
    for first occurrences, so even a passage present in every document cannot overload a group.
    """
    results = []
    for pass_index in range(passes):
        partition_fn = partial(
            _partition_suffixes, plan=plan, turn=pass_index, passes=passes
        )
        blocks = map_slices(
            passages, partition_fn, "group long, firsts binary, later binary", "symbols"
        )
        duplicates = blocks.groupBy("group").applyInArrow(
            _make_group_builder(_suffix_width(plan.depth)),
            "rank long, variant int, starts array<int>",
        )
        results.append(stored(duplicates, scratch_dir))
    return reduce(DataFrame.unionByName, results)


def build_subtree(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted leaves and each leaf's common prefix length with the previous leaf."""
    width = suffixes.shape[1]
    leaves = suffixes[np.argsort(suffixes.view(f"V{8 * width}").ravel(), kind="stable")]
    differs = np.ones((len(leaves), width + 1), bool)
    differs[1:, :width] = leaves[1:] != leaves[:-1]
    return leaves, differs.argmax(axis=1)


def _split_deep_nodes(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first leaf of each distinct path and the end markers of its duplicates."""
    leaves, lcp = build_subtree(suffixes)
    n_steps = suffixes.shape[1] - _MARKER_SYMBOLS
    is_duplicate = (lcp >= n_steps) & (lcp < n_steps + _MARKER_SYMBOLS)
    return leaves[lcp < n_steps], leaves[is_duplicate, n_steps:]


def _suffix_width(depth: int) -> int:
    return math.ceil(depth / STEP_WORDS) + _MARKER_SYMBOLS


def _encode_paths(symbols: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Encode ``depth`` words from each start as step hashes; the last two steps may overlap."""
    step_words = min(STEP_WORDS, depth)
    step_offsets = np.minimum(np.arange(0, depth, step_words), depth - step_words)
    return sliding_reduce(symbols, step_words, chained)[starts[:, None] + step_offsets]


def _suffix_starts(passages: pa.RecordBatch, depth: int):
    data, offsets = flatten_bytes(passages["symbols"])
    starts, rows = find_window_starts(offsets // 8, depth)
    return data.view(np.uint64), starts, rows, starts - offsets[rows] // 8


def _count_frequent_prefixes(
    passages: pa.RecordBatch, depth: int, share: float
) -> list:
    """Count distinct paths per frequent prefix; the empty prefix holds the total to be shuffled."""
    symbols, starts, _, _ = _suffix_starts(passages, depth)
    starts = starts[
        np.unique(sliding_reduce(symbols, depth, chained)[starts], return_index=True)[1]
    ]
    results = [np.array([[0], [0], [len(starts)]])]
    prefixes = symbols[starts]
    min_count = max(2, share * len(starts))
    for length in range(1, depth):
        values, inverse, counts = np.unique(
            prefixes, return_inverse=True, return_counts=True
        )
        is_frequent = counts >= min_count
        table = np.stack([np.full(len(values), length), values.view(np.int64), counts])
        results.append(table[:, is_frequent])
        starts = starts[is_frequent[inverse]]
        prefixes = chained(prefixes[is_frequent[inverse]], symbols[starts + length])
    return list(np.concatenate(results, axis=1))


def _partition_suffixes(
    passages: pa.RecordBatch, plan: PrefixPlan, turn: int, passes: int
) -> list:
    """Emit a row of first occurrences per group in pass ``turn``; one row also holds duplicates."""
    symbols, starts, rows, positions = _suffix_starts(passages, plan.depth)
    groups = plan.groups(symbols, starts)
    in_pass = groups % passes == turn
    if not in_pass.any():
        return [[], [], []]
    rank, variant, start = (
        passages[name].to_numpy().astype(np.int64)[rows[in_pass]]
        for name in ("rank", "variant", "start")
    )
    # Prepend the group id to each path so that the leaves are sorted by group.
    paths = [
        groups[in_pass, None].view(np.uint64),
        _encode_paths(symbols, starts[in_pass], plan.depth),
    ]
    suffixes = np.hstack(
        [*paths, _encode_end_markers(rank, variant, start + positions[in_pass])]
    )
    first_leaves, duplicates = _split_deep_nodes(suffixes)

    group_starts = find_run_starts(first_leaves[:, 0])
    blocks = [
        block.tobytes() for block in np.split(first_leaves[:, 1:], group_starts[1:])
    ]
    duplicate_blocks = [b""] * len(blocks)
    duplicate_blocks[rank[0] % len(blocks)] = duplicates.tobytes()
    return [first_leaves[group_starts, 0].view(np.int64), blocks, duplicate_blocks]


def _make_group_builder(width: int):
    def build_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Flush duplicates whenever the buffer doubles, so memory scales with distinct paths only.
        buffer = [np.empty((0, width), np.uint64)]
        for batch in batches:
            yield _decode_end_markers(_rows(batch["later"], _MARKER_SYMBOLS))
            buffer.append(_rows(batch["firsts"], width))
            if sum(map(len, buffer)) >= 2 * len(buffer[0]):
                first_leaves, duplicates = _split_deep_nodes(np.concatenate(buffer))
                buffer = [first_leaves]
                yield _decode_end_markers(duplicates)
        if len(buffer) > 1:
            yield _decode_end_markers(_split_deep_nodes(np.concatenate(buffer))[1])

    return build_group


def _rows(blocks: pa.Array, width: int) -> np.ndarray:
    return flatten_bytes(blocks)[0].view(np.uint64).reshape(-1, width)


def _encode_end_markers(
    rank: np.ndarray, variant: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Encode positions as two big-endian symbols that sort bytewise by ``(rank, variant, start)``."""
    markers = [
        rank.view(np.uint64) ^ _SIGN,
        (variant << 32 | start).view(np.uint64) ^ _SIGN,
    ]
    return np.stack(markers, axis=1).byteswap()


def _decode_end_markers(markers: np.ndarray) -> pa.RecordBatch:
    """Decode end markers into one list of word indices per document."""
    rank, packed = (markers.byteswap() ^ _SIGN).view(np.int64).T
    order = np.lexsort((packed, rank))
    rank = rank[order]
    variant = packed[order] >> 32
    start = packed[order].astype(np.int32)
    doc_starts = find_run_starts(rank, variant)
    starts = list_array(start, np.append(doc_starts, len(start)))
    return pa.record_batch(
        {
            "rank": rank[doc_starts],
            "variant": variant[doc_starts].astype(np.int32),
            "starts": starts,
        }
    )
