"""Deduplication tests on synthetic data, covering which row is kept and the shuffle size."""

import random

import pytest

from chunkyard.operators import distinct
from chunkyard.operators.splitting import SplitPlan
from chunkyard.plans import chunking
from chunkyard.sources.csv import CsvSource
from tests.support import assert_same_rows, create_df, write_files


def shuffled_bytes(plan_node) -> int:
    metric = plan_node.metrics().get("shuffleBytesWritten")
    children = plan_node.children()
    node_bytes = metric.get().value() if metric.isDefined() else 0
    return node_bytes + sum(
        shuffled_bytes(children.apply(i)) for i in range(children.size())
    )


def test_deduplication_shuffles_less_than_half_of_csv_size(spark, tmp_path, configure):
    configure("spark.sql.adaptive.enabled", "false")
    rng = random.Random(1)
    records = [
        tuple(str(rng.randrange(10, 20)) for _ in range(8)) for _ in range(50_000)
    ]
    lines = ["a,b,c,d,e,f,g,h", *map(",".join, records + records[:10_000])]
    raw_path = write_files(tmp_path, {"a.csv": "\n".join(lines)})
    df, row_count = CsvSource(raw_path, multiline=True).read_in_order(spark)
    deduplicated_df = chunking._deduplicate_in_file_order(
        df, SplitPlan(row_count, [1]), True
    ).drop("row_pos")
    assert_same_rows(deduplicated_df, {(*record, 1) for record in records})
    shuffle_size = shuffled_bytes(deduplicated_df._jdf.queryExecution().executedPlan())
    assert 0 < shuffle_size < (tmp_path / "a.csv").stat().st_size / 2


@pytest.mark.parametrize("max_shards", [0, 10_000])
def test_packed_deduplication_preserves_exact_values(
    spark, configure, monkeypatch, max_shards
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    monkeypatch.setattr(distinct, "SHARD_BYTES", 1_000)
    monkeypatch.setattr(distinct, "MAX_SHARDS", max_shards)
    rng = random.Random(2)
    texts = [None, "", "a", "A", "a ", "a,a", "\x00", "é\n😀"]
    rows = [(*rng.choices(texts, k=2), rng.choice([None, n]), n) for n in range(600)]
    rows += [("hot", None, n, n) for n in range(600, 900)]
    rows += [("low", "", 0, -(2**63)), ("high", "", 0, 2**63 - 1)]
    expected = {row[:2]: row for row in reversed(rows)}.values()
    rng.shuffle(rows)
    df = create_df(spark, rows, "`x.y` string, shard string, pack int, place bigint")
    deduplicated_df = distinct.deduplicate(df, ["x.y", "shard"], ["place"], packed=True)
    assert deduplicated_df.dtypes == df.dtypes
    assert_same_rows(deduplicated_df, expected)
    assert distinct.deduplicate(df.limit(0), ["x.y"], ["place"], packed=True).isEmpty()


def test_signed_zeros_are_duplicates_even_if_packing_is_requested(spark):
    df = create_df(spark, [(0.0, 1), (-0.0, 2)], "amount double, place bigint")
    assert_same_rows(
        distinct.deduplicate(df, ["amount"], ["place"], packed=True), [(0.0, 1)]
    )
