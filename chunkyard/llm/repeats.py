"""Substring deduplication: keep only the first occurrence of each long passage in the corpus.

Words are split on ASCII whitespace and compared by a 64-bit hash of their bytes. A word is removed
if it lies in a window of ``min_words`` words that also occurs earlier, either in a document with a
smaller id or at an earlier position in the same document. The steps are:

1. Filter out suffixes whose first ``min_words`` words are guaranteed to be unique.
2. Build a prefix-partitioned suffix tree (:mod:`chunkyard.llm.suffix_trees`) from the rest. Under
   each internal node at depth ``min_words``, every leaf except the first starts a repeat.
3. Merge those leaves along their suffix links (consecutive word positions) into maximal repeats.

Edge cases: null text has no words, and null ids sort last. Rows with the same id and text are
treated as one document and get the same result; different texts with the same id are ordered by
hash. Texts are never truncated, and empty input produces empty output.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    get,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from chunkyard.llm import suffix_trees
from chunkyard.llm.arrays import (
    WordSpans,
    binary_array,
    chained,
    flatten_bytes,
    counts_to_offsets,
    concat_ranges,
    find_run_starts,
    sliding_reduce,
    split_words,
    find_window_starts,
)
from chunkyard.llm.corpus import (
    map_slices,
    make_sliced_udf,
    stored,
    text_bytes,
    sanitize_text,
)
from chunkyard.scratch import new_scratch_path, scratch_folder

MIN_WORDS = 20
GROUP_SUFFIXES = 150_000

# Each pass over the subtree groups shuffles at most PASS_SHARE times the corpus size, or
# MIN_PASS_BYTES if that is larger. More passes reduce peak disk usage without changing the result.
PASS_SHARE = 1.5
MIN_PASS_BYTES = 256 << 20

# Longer runs of windows are split into overlapping passages to keep slices small.
_PASSAGE_WINDOWS = 10_000

_KEY = ["rank", "variant"]
_LOW_HALF = np.uint64(0xFFFFFFFF)


def find_repeats(
    docs: DataFrame, min_words: int = MIN_WORDS, group_suffixes: int = GROUP_SUFFIXES
) -> DataFrame:
    """Return ``doc_id``, ``repeats``, deduplicated ``text``, ``n_words`` and ``n_removed`` per row.

    ``repeats`` lists the maximal repeats as word indices from ``start`` to ``end`` (exclusive);
    adjacent repeats may overlap. Whitespace between the remaining words is preserved.
    ``group_suffixes`` is the approximate number of suffixes a task holds in memory at once.
    """
    deduped = _with_repeats_removed(
        docs.select("doc_id", "text"), min_words, group_suffixes
    )
    return deduped.select(
        col("row.doc_id").cast("long").alias("doc_id"), "repeats", "kept.*"
    )


def remove_repeats(
    docs: DataFrame, min_words: int = MIN_WORDS, group_suffixes: int = GROUP_SUFFIXES
) -> DataFrame:
    """Remove repeated passages from ``text``, preserving all rows, columns and null texts."""
    text = when(col("row.text").isNotNull(), col("kept.text"))
    deduped = _with_repeats_removed(docs, min_words, group_suffixes)
    return deduped.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _document_key() -> list[Column]:
    rank = coalesce(col("doc_id").cast("long"), lit(2**63 - 1))
    return [rank.alias("rank"), F.hash("text").alias("variant")]


def _with_repeats_removed(
    docs: DataFrame, min_words: int, group_suffixes: int
) -> DataFrame:
    if min_words < 1:
        raise ValueError("min_words must be positive")
    repeats = _find_maximal_repeats(docs, min_words, group_suffixes)
    joined = docs.select(*_document_key(), struct("*").alias("row")).join(
        repeats, _KEY, "left"
    )
    joined = joined.select("row", coalesce("repeats", array()).alias("repeats"))
    remove_udf = make_sliced_udf(
        _remove_spans, "struct<text: string, n_words: long, n_removed: long>"
    )
    return joined.withColumn("kept", remove_udf(sanitize_text("row.text"), "repeats"))


def _find_maximal_repeats(
    docs: DataFrame, depth: int, group_suffixes: int
) -> DataFrame:
    spark = docs.sparkSession
    texts = docs.select(*_document_key(), sanitize_text().alias("text"))
    with scratch_folder(spark) as scratch_dir:
        candidates = stored(_find_candidate_windows(texts, depth), scratch_dir)
        passages = stored(
            _extract_passages(texts.join(candidates, _KEY), depth), scratch_dir
        )
        plan = suffix_trees.plan_prefixes(passages, depth, group_suffixes, scratch_dir)
        bytes_per_pass = max(PASS_SHARE * text_bytes(docs), MIN_PASS_BYTES)
        passes = max(1, math.ceil(plan.shuffled_bytes / bytes_per_pass))
        duplicates = suffix_trees.find_duplicate_suffixes(
            passages, plan, passes, scratch_dir
        )
        starts = sort_array(array_distinct(flatten(collect_set("starts"))))
        per_doc = duplicates.groupBy(_KEY).agg(starts.alias("starts"))
        repeats = per_doc.select(
            *_KEY, _starts_to_spans(col("starts"), depth).alias("repeats")
        )
        return stored(repeats, new_scratch_path(spark, "repeats"))


def _starts_to_spans(starts: Column, depth: int) -> Column:
    """Convert each run of consecutive window ``starts`` to the word span it covers."""
    run_starts = F.filter(
        starts, lambda pos, i: ~get(starts, i - 1).eqNullSafe(pos - 1)
    )
    run_ends = F.filter(starts, lambda pos, i: ~get(starts, i + 1).eqNullSafe(pos + 1))
    span_ends = transform(run_ends, lambda pos: pos + depth)
    return arrays_zip(run_starts.alias("start"), span_ends.alias("end"))


def _find_candidate_windows(texts: DataFrame, depth: int) -> DataFrame:
    """Return each document's ``spans`` of window starts whose anchor occurs more than once.

    A window's anchor is its minimizer: the half-length n-gram with the lowest hash. Equal windows
    have equal anchors, so no repeat is missed, and adjacent windows usually share an anchor, which
    keeps the shuffle small. Only rows with ``copy`` 0 are matched across slices. That value marks
    an anchor's first occurrence in a slice, unless the task has already reported it as a duplicate.
    This limits skew: a very common anchor sends only one row per task to the shared partition.
    """
    schema = "anchor long, copy long, twice boolean, rank long, variant int, start int, end int"
    anchors = map_slices(texts, _AnchorFinder(depth), schema)
    has_match = count("*").over(Window.partitionBy("anchor", "copy")) > 1
    repeated = anchors.withColumn("twice", col("twice") | has_match).filter("twice")
    return repeated.groupBy(_KEY).agg(
        collect_set(struct("start", "end")).alias("spans")
    )


class _AnchorFinder:
    """Finds anchors in successive slices. Stateful, so each task has its own instance."""

    def __init__(self, depth: int):
        self._depth = depth
        self._anchor_words = (depth + 1) // 2
        self._known_twice = np.empty(0, np.int64)

    def __call__(self, batch: pa.RecordBatch) -> list:
        anchors, rows, start, end = self._anchored_runs(
            split_words(*flatten_bytes(batch["text"]))
        )
        distinct, first_indices, inverse, counts = np.unique(anchors, True, True, True)
        is_known = np.isin(distinct, self._known_twice, assume_unique=True)
        is_duplicate = (counts > 1) | is_known
        self._known_twice = distinct[is_duplicate]

        rank = batch["rank"].to_numpy()[rows]
        salt = rank.copy()
        salt[first_indices[~is_known]] = 0
        return [
            anchors,
            salt,
            is_duplicate[inverse],
            rank,
            batch["variant"].take(rows),
            start,
            end,
        ]

    def _anchored_runs(self, words: WordSpans) -> tuple[np.ndarray, ...]:
        """Return the anchor, row index, start and end of each run of windows sharing an anchor."""
        hashes = sliding_reduce(words.hashes(), self._anchor_words, chained)
        indexed = hashes & ~_LOW_HALF | np.arange(len(hashes), dtype=np.uint64)
        starts, rows = find_window_starts(words.bounds, self._depth)
        minima = sliding_reduce(
            indexed, self._depth - self._anchor_words + 1, np.minimum
        )[starts]
        runs = find_run_starts(minima)
        start = starts[runs] - words.bounds[rows[runs]]
        end = start + np.diff(runs, append=len(starts))
        return hashes[minima[runs] & _LOW_HALF].view(np.int64), rows[runs], start, end


def _extract_passages(candidates: DataFrame, depth: int) -> DataFrame:
    """Extract the word hashes for each run of candidate windows, co-locating similar passages."""
    schema = "likeness long, rank long, variant int, start int, symbols binary"
    passages = map_slices(
        candidates, partial(_extract_batch_passages, depth=depth), schema
    )
    return (
        passages.hint("rebalance", "likeness")
        .sortWithinPartitions("likeness")
        .drop("likeness")
    )


def _extract_batch_passages(batch: pa.RecordBatch, depth: int) -> list:
    words = split_words(*flatten_bytes(batch["text"]))
    rows, starts, ends = _merge_spans(batch["spans"], words.bounds)
    n_parts = -((starts - ends) // _PASSAGE_WINDOWS)
    starts = np.repeat(starts, n_parts) + _PASSAGE_WINDOWS * concat_ranges(
        np.zeros_like(n_parts), n_parts
    )
    ends = np.minimum(np.repeat(ends, n_parts), starts + _PASSAGE_WINDOWS)
    rows, lengths = np.repeat(rows, n_parts), ends - starts + depth - 1
    word_indices = concat_ranges(starts, lengths)
    offsets = counts_to_offsets(lengths)
    symbols = words.hashes()[word_indices]
    hashes = sliding_reduce(symbols, depth, chained)[
        find_window_starts(offsets, depth)[0]
    ]
    min_hashes = np.minimum.reduceat(
        hashes, counts_to_offsets(ends - starts)[:-1]
    ).view(np.int64)
    key = [batch[name].take(rows) for name in _KEY]
    return [
        min_hashes,
        *key,
        starts - words.bounds[rows],
        binary_array(symbols, 8 * offsets),
    ]


def _merge_spans(spans: pa.Array, bounds: np.ndarray):
    """Merge overlapping or adjacent spans per row; return rows and batch-wide starts and ends."""
    rows = np.repeat(np.arange(len(spans)), spans.value_lengths().to_numpy())
    starts, ends = (
        column.to_numpy() + bounds[rows] for column in spans.flatten().flatten()
    )
    order = np.argsort(starts)
    rows, starts, max_ends = (
        rows[order],
        starts[order],
        np.maximum.accumulate(ends[order]),
    )
    is_boundary = np.ones(len(rows) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > max_ends[:-1]) | (rows[1:] != rows[:-1])
    return rows[is_boundary[:-1]], starts[is_boundary[:-1]], max_ends[is_boundary[1:]]


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    words = split_words(data, offsets)
    rows, starts, ends = _merge_spans(spans, words.bounds)
    # Remove each word together with its trailing whitespace.
    byte_starts = words.starts[starts]
    sizes = (
        np.minimum(np.append(words.starts, len(data))[ends], offsets[rows + 1])
        - byte_starts
    )
    remaining_data = np.delete(data, concat_ranges(byte_starts, sizes))
    n_removed_bytes = np.bincount(rows, sizes, len(texts)).astype(np.int64)
    n_removed_words = np.bincount(rows, ends - starts, len(texts)).astype(np.int64)
    deduped = binary_array(remaining_data, offsets - counts_to_offsets(n_removed_bytes))
    columns = [deduped, np.diff(words.bounds), n_removed_words]
    return pa.StructArray.from_arrays(columns, ["text", "n_words", "n_removed"])
