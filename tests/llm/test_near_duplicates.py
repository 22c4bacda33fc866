"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from chunkyard.llm import near_duplicates, queries
from chunkyard.llm.minhash import MinHash
from chunkyard.queries.lake import table
from tests.llm.corpora import (
    make_corpus,
    collect_ids_and_texts,
    make_edge_case_documents,
    generate_text,
    words,
)
from tests.support import assert_same_rows, create_df


def shingles(text):
    tokens = [word.encode().lower() for word in words(text)]
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))} - {()}


def brute_force_clusters(rows, threshold_pct=85):
    shingle_sets = {
        doc_id: shingles(text) for doc_id, text in rows if doc_id is not None
    }
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        if left and 100 * min(len(left), len(right)) >= threshold_pct * max(
            len(left), len(right)
        ):
            overlap = len(left & right)
            if 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap):
                merged = clusters[left_id] | clusters[right_id]
                clusters.update(dict.fromkeys(merged, merged))
    roots = {None: None} | {
        doc_id: min(cluster) for doc_id, cluster in clusters.items()
    }
    return [
        (key, len(shingles(text)), roots[key], roots[key] == key) for key, text in rows
    ]


def make_near_duplicate_chains(count):
    """Derive each text from an earlier one by changing a word or two, forming chains with gaps."""
    rng = random.Random(3)
    texts = [words(generate_text("origin", 90))]
    for i in range(count):
        variant = list(rng.choice(texts))
        for _ in range(rng.choice([1, 1, 2])):
            variant[rng.randrange(90)] = f"new{i}"
        texts.append(variant)
    return list(zip(rng.sample(range(1000, 9000), len(texts)), map(" ".join, texts)))


def make_near_duplicate(doc_id, positions):
    """Return a synthetic 150-word text with a document-specific word at each of ``positions``."""
    tokens = words(generate_text("edited", 150))
    return " ".join(
        f"own{doc_id}" if i in positions else word for i, word in enumerate(tokens)
    )


@pytest.fixture
def proposed(monkeypatch):
    """Record how many candidate edges each step submits for verification, star edges first."""
    counts = []
    verify_edges = near_duplicates._confirmed

    def count_and_verify(edges, *args, **kwargs):
        counts.append(edges.count())
        return verify_edges(edges, *args, **kwargs)

    monkeypatch.setattr(near_duplicates, "_confirmed", count_and_verify)
    return counts


def test_sample_documents_match_brute_force(spark, sample_lake):
    rows = table(spark, sample_lake, "documents").select("doc_id", "text").collect()
    assert_same_rows(
        queries.near_duplicates(spark, sample_lake), brute_force_clusters(rows)
    )


def test_edge_case_rows_large_clusters_and_threshold_boundary(spark, nothing_is_small):
    rows = (
        make_edge_case_documents()
        + make_near_duplicate_chains(150)
        + [(11, ""), (12, "ONE"), (13, "É"), (14, "é")]
    )
    rows += [(100 + n, generate_text("hot", 40)) for n in range(100)]
    rows += [
        (300 + n, f"{generate_text('footer', 60)} {generate_text(n, 12)}")
        for n in range(40)
    ]
    rows += [
        (20, generate_text("at", 104)),
        (21, generate_text("at", 89)),
        (22, generate_text("low", 104)),
    ]
    rows += [(23, generate_text("low", 88)), (24, generate_text("nameless", 70))]
    expected = brute_force_clusters(rows)
    assert {(21, 85, 20, False), (23, 84, 23, True)} <= set(expected)
    assert_same_rows(
        near_duplicates.group_near_duplicates(make_corpus(spark, rows), 85), expected
    )


def test_low_threshold_has_no_false_negatives(spark):
    rows = [
        (2 * n + half, generate_text(n, 104 - 50 * half))
        for n in range(40)
        for half in (0, 1)
    ]
    expected = brute_force_clusters(rows, 50)
    assert sum(is_kept for *_, is_kept in expected) == 40
    assert_same_rows(
        near_duplicates.group_near_duplicates(make_corpus(spark, rows), 50), expected
    )


def test_lsh_bands_bound_false_negative_rate_at_every_threshold():
    for threshold_pct in range(1, 101):
        minhash = MinHash.for_threshold(threshold_pct)
        assert (1 - (threshold_pct / 100) ** minhash.band_bins) ** minhash.bands <= 1e-6
    assert MinHash.for_threshold(85) == MinHash(5, 36, 7)
    for threshold_pct in (0, 101):
        with pytest.raises(ValueError):
            MinHash.for_threshold(threshold_pct)


def test_links_bucket_members_similar_only_to_each_other(spark):
    class SingleBucketMinHash(MinHash):
        def signature(self, shingles):
            return np.zeros(1, np.int64)

    rows = make_near_duplicate_chains(60)
    clusters = near_duplicates.group_near_duplicates(
        make_corpus(spark, rows), 85, SingleBucketMinHash(5, 1, 1)
    )
    assert_same_rows(clusters, brute_force_clusters(rows))


def test_variants_similar_only_to_original_avoid_all_pairs_comparison(spark, proposed):
    rng = random.Random(5)
    rows = [
        (n, make_near_duplicate(n, rng.sample(range(4, 146), 2 if n else 0)))
        for n in range(600)
    ]
    expected = brute_force_clusters(rows)
    assert sum(is_kept for *_, is_kept in expected) == 1
    assert_same_rows(
        near_duplicates.group_near_duplicates(make_corpus(spark, rows), 85), expected
    )
    assert sum(proposed[1:]) < 5 * len(rows)


def test_unmatched_document_is_not_compared_with_every_cluster_member(spark, proposed):
    rows = [(n, make_near_duplicate(n, [10 + 10 * (n % 3)])) for n in range(600)]
    rows += [
        (600 + n, make_near_duplicate(600 + n, [40 + 5 * n, 95 + 5 * n]))
        for n in range(10)
    ]
    rows += [
        (610 + n, make_near_duplicate(610 + n, range(40, 145))) for n in range(300)
    ]
    expected = brute_force_clusters(rows)
    assert sum(is_kept for *_, is_kept in expected) == 311
    assert_same_rows(
        near_duplicates.group_near_duplicates(make_corpus(spark, rows), 85), expected
    )
    assert sum(proposed[1:]) < len(rows)


def test_bucket_yields_one_edge_per_member(spark, tmp_path):
    nodes = create_df(
        spark,
        [(n, [7, 1000 + n]) for n in range(200)],
        "node long, buckets array<long>",
    )
    star_edges = near_duplicates.build_star_edges(nodes, str(tmp_path)).collect()
    assert len(star_edges) == 200 and len({row.centre for row in star_edges}) == 1


def test_keeps_one_document_per_cluster(spark):
    text = generate_text(1, 200)
    rows = [
        (5, text),
        (5, text),
        (9, text + " more"),
        (7, text.upper()),
        (None, text),
        (1, None),
    ]
    deduped = collect_ids_and_texts(
        near_duplicates.drop_near_duplicates(make_corpus(spark, rows))
    )
    assert_same_rows(deduped, [(5, text), (None, text), (1, None)])


def test_null_ids_do_not_skew_partitions(spark, configure, nothing_is_small):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(None, generate_text(n, 10)) for n in range(400)] + [
        (1, generate_text(1, 10)),
        (2, generate_text(1, 10)),
    ]
    deduped = near_duplicates.drop_near_duplicates(make_corpus(spark, rows))
    partition_sizes = Counter(deduped.select(spark_partition_id()).collect())
    assert partition_sizes.total() == 401 and max(partition_sizes.values()) < 150


def test_default_similarity_threshold_is_80_percent(spark):
    rows = [(1, generate_text("at", 104)), (2, generate_text("at", 84))]
    rows += [(3, generate_text("low", 104)), (4, generate_text("low", 83))]
    deduped = collect_ids_and_texts(
        near_duplicates.drop_near_duplicates(make_corpus(spark, rows))
    )
    assert sorted(doc_id for doc_id, _ in deduped) == [1, 3, 4]


def test_empty_table(spark):
    assert (
        collect_ids_and_texts(
            near_duplicates.drop_near_duplicates(make_corpus(spark, []))
        )
        == []
    )


@pytest.mark.parametrize("size", [6, 60, 6000])
def test_signatures_estimate_jaccard_similarity_regardless_of_empty_bins(size):
    minhash, estimates = MinHash(), []
    for seed in range(60):
        texts = pa.array(
            [generate_text(seed, size + 4), generate_text(seed, size // 2 + 4)]
        )
        shingle_sets = minhash.shingle_sets(texts)
        left, right = map(minhash.signature, shingle_sets)
        assert set(left) <= set(shingle_sets[0])
        estimates.append(np.mean(left == right))
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.02)
    assert np.std(estimates) < 0.05
