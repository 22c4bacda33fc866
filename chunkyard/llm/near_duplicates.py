"""Near-duplicate detection using MinHash LSH with a star graph per bucket.

1. Collapse documents with identical shingle sets into one node, identified by their smallest id.
2. In each bucket of each band, pick one node as the centre and pair only it with the others. This
   gives each node at most one candidate edge per band, regardless of bucket size.
3. Verify every edge against the full shingle sets and compute connected components.
4. Star edges miss members that are similar to each other but not to the centre, so buckets that
   still span several components are resolved with an exact, prefix-filtered similarity join.
   Each node is first compared with only the best candidate per prefix shingle, which attaches a
   large cluster's outliers in linear time. All candidates between the components that remain
   separate are then verified.

Edge cases: null texts and texts without words are never matched. Neither are rows with a null id,
which are kept with a null component. Rows sharing an id are treated as one document with several
texts, any of which can match. Texts are never truncated, and empty input produces empty output.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    first,
    isnotnull,
    lit,
    max_by,
    min_by,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from chunkyard.llm.corpus import documents, get_shuffle_partitions, stored
from chunkyard.llm.minhash import MinHash
from chunkyard.operators.components import connected_components
from chunkyard.operators.joins import lookup_join
from chunkyard.scratch import new_scratch_path, scratch_folder

MIN_PERCENT = 80

# Approximate number of shingles a task holds in memory while verifying edges.
SHARD_SHINGLES = 2_000_000


def group_near_duplicates(
    docs: DataFrame, min_percent: int = MIN_PERCENT, minhash: MinHash | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Two documents are linked if their shingle sets have at least ``min_percent`` Jaccard similarity.
    ``component_id`` is the smallest id in the connected component; that document is ``kept``.
    If ``minhash`` is omitted, the LSH bands are derived from the threshold.
    """
    minhash = minhash or MinHash.for_threshold(min_percent)
    spark, texts = docs.sparkSession, documents(docs)
    with scratch_folder(spark) as scratch_dir:
        sketches = stored(minhash.sketches(texts), scratch_dir)
        nodes, exact_edges = _merge_equal_sets(sketches, scratch_dir)
        star_edges = stored(build_star_edges(nodes, scratch_dir), scratch_dir)
        similar_edges = _find_similar_pairs(
            texts, star_edges, minhash, min_percent, scratch_dir
        )
        roots = connected_components(
            stored(similar_edges.union(exact_edges), scratch_dir)
        ).toDF("doc_id", "root")
        grouped = sketches.join(roots, "doc_id", "left").select(
            "doc_id",
            "n_shingles",
            coalesce("root", "doc_id").alias("component_id"),
            col("root").isNull().alias("kept"),
        )
        return stored(grouped, new_scratch_path(spark, "near-duplicates"))


def drop_near_duplicates(
    docs: DataFrame, min_percent: int = MIN_PERCENT, minhash: MinHash | None = None
) -> DataFrame:
    """Drop near-duplicates and deduplicate rows by id and text, preserving all columns."""
    duplicate_ids = (
        group_near_duplicates(docs, min_percent, minhash)
        .filter("NOT kept")
        .select("doc_id")
    )
    rows = docs.select(
        "doc_id", xxhash64("text").alias("variant"), struct("*").alias("row")
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id", "variant").orderBy("variant")
    )
    retained = lookup_join(
        rows, duplicate_ids.distinct(), "doc_id", "left_anti"
    ).withColumn("copy", row_number)
    return retained.filter("copy = 1").select("row.*")


def build_star_edges(nodes: DataFrame, scratch_dir: str) -> DataFrame:
    """Return ``bucket``, ``node``, ``centre`` and ``members`` for buckets with multiple nodes.

    Centres are chosen independently per bucket, so a single outlier cannot split a large cluster.
    """
    members = nodes.select("node", explode("buckets").alias("bucket"))
    centre = min_by("node", xxhash64("bucket", "node")).alias("centre")
    centres = members.groupBy("bucket").agg(centre, count("*").alias("members"))
    return lookup_join(
        members, stored(centres.filter("members > 1"), scratch_dir), "bucket", "inner"
    )


def _merge_equal_sets(
    sketches: DataFrame, scratch_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return one ``node`` with its ``buckets`` per distinct set, and edges from its duplicates."""
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    nodes = valid_sketches.groupBy("digest").agg(
        F.min("doc_id").alias("node"),
        first("buckets").alias("buckets"),
        count("*").alias("n"),
    )
    nodes = stored(nodes, scratch_dir)
    duplicated_nodes = nodes.filter("n > 1").select("digest", "node")
    return nodes, lookup_join(
        valid_sketches, duplicated_nodes, "digest", "inner"
    ).select("doc_id", "node")


def _find_similar_pairs(
    texts: DataFrame,
    star_edges: DataFrame,
    minhash: MinHash,
    min_percent: int,
    scratch_dir: str,
) -> DataFrame:
    """Return edges that transitively connect all similar nodes sharing a bucket."""
    member_ids = star_edges.select(col("node").alias("doc_id")).distinct()
    sets = minhash.sets(texts.join(member_ids, "doc_id", "left_semi"))
    sets = stored(sets.withColumnRenamed("doc_id", "node"), scratch_dir)
    total_shingles = sets.agg(F.sum(size("shingles"))).first()[0] or 0
    shards = max(
        math.ceil(total_shingles / SHARD_SHINGLES),
        4 * get_shuffle_partitions(texts.sparkSession),
    )
    verify_edges = partial(_confirmed, shards=shards, min_percent=min_percent)

    roots = connected_components(stored(verify_edges(star_edges, sets), scratch_dir))
    unresolved = stored(
        sets.join(_find_unresolved_nodes(star_edges, roots, scratch_dir), "node"),
        scratch_dir,
    )
    prefixes = _select_prefix_shingles(unresolved, min_percent, scratch_dir)
    best_edges = verify_edges(
        _best_candidate_edges(prefixes, min_percent, scratch_dir), unresolved
    )
    roots = connected_components(stored(roots.union(best_edges), scratch_dir))
    return roots.union(
        verify_edges(
            _remaining_candidate_edges(prefixes, roots, min_percent, scratch_dir),
            unresolved,
        )
    )


def _confirmed(
    edges: DataFrame, sets: DataFrame, shards: int, min_percent: int
) -> DataFrame:
    """Return the ``node, centre`` edges whose full shingle sets meet the Jaccard threshold.

    Nodes are hash-partitioned into shards, and a centre's set is replicated once to each shard that
    holds a neighbour. For large buckets, this avoids both a copy per edge and a hot key.
    """
    shard = pmod(xxhash64("node"), lit(shards)).alias("shard")
    probes = edges.filter("node != centre").groupBy(shard, "centre")
    probes = probes.agg(collect_set("node").alias("partners")).withColumnRenamed(
        "centre", "node"
    )
    sets = sets.select("node", "shingles")
    rows = sets.select(shard, "*").unionByName(
        probes.join(sets, "node"), allowMissingColumns=True
    )

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard, sets_by_node = None, {}
        for batch in batches:
            verified_edges = []
            columns = (
                batch[name].to_pylist() for name in ("shard", "node", "partners")
            )
            for shard_id, node, neighbours, shingles in zip(
                *columns, batch["shingles"]
            ):
                if shard_id != current_shard:
                    current_shard, sets_by_node = shard_id, {}
                node_set = shingles.values.to_numpy()
                if neighbours is None:
                    sets_by_node.setdefault(node, []).append(node_set)
                for neighbour in neighbours or ():
                    if any(
                        _meets_jaccard_threshold(node_set, other, min_percent)
                        for other in sets_by_node[neighbour]
                    ):
                        verified_edges.append((neighbour, node))
            endpoints = np.array(verified_edges, np.int64).reshape(-1, 2)
            yield pa.record_batch({"node": endpoints[:, 0], "centre": endpoints[:, 1]})

    partitioned = rows.repartition("shard").sortWithinPartitions(
        "shard", isnotnull("partners")
    )
    return partitioned.mapInArrow(verify_partition, "node long, centre long")


def _meets_jaccard_threshold(
    left: np.ndarray, right: np.ndarray, min_percent: int
) -> bool:
    merged = np.sort(np.concatenate([left, right]), kind="stable")
    intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
    return 100 * intersection_size >= min_percent * (len(merged) - intersection_size)


def _find_unresolved_nodes(
    star_edges: DataFrame, roots: DataFrame, scratch_dir: str
) -> DataFrame:
    """Return each leaf's ``node`` and ``component`` for stars whose leaves span components."""
    leaves = _with_component(star_edges.filter("members > 2 AND node != centre"), roots)
    leaves = stored(leaves.select("bucket", "node", "component"), scratch_dir)
    split_buckets = leaves.groupBy("bucket").agg(
        expr("min(component) < max(component) AS divided")
    )
    split_buckets = stored(split_buckets.filter("divided"), scratch_dir)
    return (
        lookup_join(leaves, split_buckets, "bucket", "left_semi")
        .select("node", "component")
        .distinct()
    )


def _with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots, "node", "left")
    return joined.withColumn("component", coalesce("root", "node")).drop("root")


def _select_prefix_shingles(
    sets: DataFrame, min_percent: int, scratch_dir: str
) -> DataFrame:
    """Return each ``shingle`` that could be the first a ``node`` shares with another ``component``.

    Shingles unique to one component are dropped, and the others are sorted by ascending frequency.
    The overlap of two sets is bounded by each one's ``rest``, the suffix length from their first
    common shingle, which must be enough to meet the threshold (the filters of Xiao et al.,
    "Efficient Similarity Joins for Near Duplicate Detection", 2008). Sets that share only
    boilerplate produce no rows.
    """
    sets_with_size = sets.withColumn("size", size("shingles"))
    exploded = sets_with_size.withColumn("shingle", explode("shingles")).drop(
        "shingles"
    )
    frequencies = exploded.groupBy("shingle").agg(
        count("*").alias("sets"), expr("min(component) < max(component) AS divided")
    )
    frequencies = stored(frequencies.filter("divided").drop("divided"), scratch_dir)
    rarest_first = sort_array(collect_set(struct("sets", "shingle")))["shingle"]
    shared_shingles = lookup_join(
        exploded, frequencies, "shingle", "inner"
    ).repartition("node", "digest")
    candidates = shared_shingles.groupBy("node", "digest", "component", "size").agg(
        rarest_first.alias("shared")
    )
    candidates = candidates.filter(f"100L * size(shared) >= {min_percent}L * size")

    # Among a component's sets with the same shared shingles, the smallest covers all their matches.
    smallest_sets = candidates.groupBy("component", "shared").agg(
        min_by("node", struct("size", "node")).alias("node"),
        F.min("size").alias("size"),
    )
    prefix_length = f"int(size(shared) + 1 - ({min_percent}L * size + 99) DIV 100)"
    prefixes = smallest_sets.selectExpr(
        "node",
        "component",
        "size",
        "size(shared) AS total",
        f"slice(shared, 1, {prefix_length}) AS rare",
    ).selectExpr("*", "posexplode(rare) AS (place, shingle)")
    suffix_length = expr("bigint(total - place) AS rest")
    return stored(
        prefixes.select("shingle", "node", "component", "size", suffix_length),
        scratch_dir,
    )


def _candidate_join_condition(min_percent: int) -> str:
    """Build the SQL predicate for cross-component pairs that pass the positional filter."""
    return (
        f"component != other_component AND {100 + min_percent} * least(rest, other_rest)"
        f" >= {min_percent}L * (size + other_size)"
    )


def _best_candidate_edges(
    prefixes: DataFrame, min_percent: int, scratch_dir: str
) -> DataFrame:
    """Return at most one edge per prefix row, to the set with the most slack for that shingle.

    Among edited copies of a text, this picks the least edited one, which matches most others.
    """
    slack = expr(f"{100 + min_percent} * rest - {min_percent}L * size")
    best_candidate = max_by(
        struct("node", "component", "size", "rest"), struct(slack, "node")
    )
    centres = (
        prefixes.groupBy("shingle")
        .agg(best_candidate.alias("best"))
        .select("shingle", "best.*")
    )
    centres = centres.toDF(
        "shingle", "centre", "other_component", "other_size", "other_rest"
    )
    candidates = lookup_join(prefixes, stored(centres, scratch_dir), "shingle", "inner")
    return candidates.filter(_candidate_join_condition(min_percent)).select(
        "node", "centre"
    )


def _remaining_candidate_edges(
    prefixes: DataFrame, roots: DataFrame, min_percent: int, scratch_dir: str
) -> DataFrame:
    """Return candidate edges covering every pair of components in ``roots`` that has a match."""
    weights = roots.groupBy(col("root").alias("component")).agg(
        count("*").alias("weight")
    )
    prefixes = lookup_join(
        _with_component(prefixes, roots), stored(weights, scratch_dir), "component"
    )
    prefixes = prefixes.select("shingle", "node", "component", "weight", "size", "rest")
    prefixes = stored(prefixes.fillna({"weight": 0}), scratch_dir)

    # The smaller set of a pair needs a longer suffix. A component's sets with the same size and
    # suffix length are tested as one group, to avoid a self-join within a large component.
    group_keys = [
        "shingle",
        "other_component",
        "other_weight",
        "other_size",
        "other_rest",
    ]
    other_prefixes = prefixes.filter(
        f"{100 + min_percent} * rest >= {2 * min_percent}L * size"
    )
    other_prefixes = other_prefixes.toDF("shingle", "other", *group_keys[1:])
    candidates = prefixes.join(other_prefixes.select(group_keys).distinct(), "shingle")
    candidates = candidates.filter(
        f"size >= other_size AND {_candidate_join_condition(min_percent)}"
    )
    # An outlier may be compared with many sets of a large component, so make it the centre.
    in_smaller_component = col("weight") < col("other_weight")
    endpoints = when(in_smaller_component, array("other", "node")).otherwise(
        array("node", "other")
    )
    return candidates.join(other_prefixes, group_keys).select(
        endpoints[0].alias("node"), endpoints[1].alias("centre")
    )
