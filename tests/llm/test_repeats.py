"""Test substring deduplication against a brute-force sliding-window reference."""

import random
from collections import Counter

import numpy as np
import pytest

from chunkyard.llm import queries, repeats, suffix_trees
from chunkyard.llm.arrays import mix64
from tests.llm.corpora import (
    make_corpus,
    collect_ids_and_texts,
    make_edge_case_documents,
    generate_text,
    words,
)
from tests.support import assert_matches_sql, assert_same_rows, create_df


def brute_force_remove_repeats(rows, width):
    """Return (doc ID, deduplicated text, word count, removed word count) for each row."""
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        tokens, removed_positions = words(text), set()
        for pos in range(len(tokens) - width + 1):
            if (window := tuple(tokens[pos : pos + width])) in seen:
                removed_positions.update(range(pos, pos + width))
            seen.add(window)
        deduped_text = " ".join(
            word for pos, word in enumerate(tokens) if pos not in removed_positions
        )
        results[doc_id, text] = (
            doc_id,
            deduped_text,
            len(tokens),
            len(removed_positions),
        )
    return [results[row] for row in rows]


def run_repeat_removal(spark, rows, **options):
    result = repeats.find_repeats(make_corpus(spark, rows), **options).collect()
    return [
        (row.doc_id, " ".join(words(row.text)), row.n_words, row.n_removed)
        for row in result
    ]


def test_sample_documents_match_sql(spark, sample_lake):
    result = queries.repeated_passages(spark, sample_lake)
    assert_matches_sql(result, sample_lake, queries.REPEATED_PASSAGES_SQL)


def test_edge_cases_periodic_text_and_shared_passages_match_brute_force(spark):
    passage = generate_text("passage", 55)
    rows = make_edge_case_documents() + [(9, "la " * 300), (10, "tick tock\n" * 40)]
    rows += [(0, generate_text("nameless", 30)), (11, generate_text("long", 25_000))]
    rows += [
        (100 + n, f"{generate_text(n, n)} {passage} {generate_text(-n - 0.5, 9)}")
        for n in range(60)
    ]
    rows += [
        (20, generate_text("passage", 19)),
        (900, generate_text("passage", 20)),
        (901, passage.upper()),
    ]
    assert_same_rows(
        run_repeat_removal(spark, rows), brute_force_remove_repeats(rows, 20)
    )


@pytest.mark.parametrize("width", [1, 7])
def test_small_groups_and_multiple_passes_match_brute_force(spark, monkeypatch, width):
    monkeypatch.setattr(repeats, "MIN_PASS_BYTES", 60_000)
    monkeypatch.setattr(suffix_trees, "MAX_BINS", 4)
    rng = random.Random(width)
    rows = [
        (n, generate_text(n, rng.randrange(90), 3 if width > 1 else 900))
        for n in range(50)
    ]
    assert_same_rows(
        run_repeat_removal(spark, rows, min_words=width, group_suffixes=40),
        brute_force_remove_repeats(rows, width),
    )


def test_single_word_mismatch_at_any_position_breaks_repeat(spark):
    width = 10
    original = words(generate_text("original", 10))
    rows = [
        (pos, " ".join([*original[:pos], "other", *original[pos + 1 :]]))
        for pos in range(width)
    ]
    rows += [(20, " ".join(original)), (21, " ".join(original))]
    expected = brute_force_remove_repeats(rows, width)
    assert [doc_id for doc_id, *_, n_removed in expected if n_removed] == [21]
    assert_same_rows(run_repeat_removal(spark, rows, min_words=width), expected)


def test_removes_maximal_repeats_and_preserves_remaining_whitespace(spark):
    rows = [(1, "a b c d e"), (2, " x\ta b\nc d e\n\ny  z a b c"), (3, None)]
    deduped_rows = collect_ids_and_texts(
        repeats.remove_repeats(make_corpus(spark, rows), min_words=3)
    )
    assert sorted(deduped_rows) == [rows[0], (2, " x\ty  z "), rows[2]]
    result = (
        repeats.find_repeats(make_corpus(spark, rows), min_words=3)
        .filter("doc_id = 2")
        .first()
    )
    assert [tuple(span) for span in result.repeats] == [(1, 6), (8, 11)]


def test_empty_table(spark):
    assert collect_ids_and_texts(repeats.remove_repeats(make_corpus(spark, []))) == []


def test_build_subtree_returns_sorted_leaves_and_common_prefix_lengths():
    suffixes = np.array(
        [[2, 1, 1], [1, 2, 3], [1, 1, 1], [1, 2, 2], [1, 2, 3]], np.uint64
    )
    leaves, lcp_lengths = suffix_trees.build_subtree(suffixes)
    assert leaves.tolist() == sorted(suffixes.tolist())
    assert lcp_lengths.tolist() == [0, 1, 2, 3, 0]


def test_skewed_groups_are_split_by_longer_prefixes(spark, tmp_path):
    rng = np.random.default_rng(1)
    word_ids = np.where(rng.random(40_000) < 0.5, 1, rng.integers(2, 5000, 40_000))
    symbols = mix64(word_ids.astype(np.uint64))
    passages = create_df(
        spark, [(part.tobytes(),) for part in np.split(symbols, 4)], "symbols binary"
    )
    plan = suffix_trees.plan_prefixes(passages, 20, 1000, str(tmp_path))
    group_sizes = Counter(plan.groups(symbols, np.arange(len(symbols) - 19)).tolist())
    assert len(plan.extended[0]) == 1 and len(plan.extended[5]) == 1
    assert max(group_sizes.values()) < 2000
