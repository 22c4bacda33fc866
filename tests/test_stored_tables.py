"""Tests for versioned tables and the publishing, maintenance and storage report jobs."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import concat, expr, lit

from chunkyard.operators.integrity import IntegrityError
from chunkyard.operators.revisions import RevisionSpec
from chunkyard.operators.uploads import file_versions
from chunkyard.operators.validation import ColumnRule
from chunkyard.plans import maintenance, publishing, storage_reports
from chunkyard.sources import parquet
from chunkyard.sources.versioned import VersionedTable
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    list_subdirs,
    create_df,
    get_physical_plan,
    write_files,
)

ROW_SCHEMA = "record_id bigint, file_id bigint, note string"
LISTING_SCHEMA = "file_id bigint, file_path string, arrived_at timestamp_ntz"
REVISIONS = RevisionSpec("key", "at", ["key", "at", "note"])
EARLY = "2025-01-01 00:00:00"
LATE = "2025-01-02 00:00:00"


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "the table"))


def test_restore_preserves_history_without_copying_data(spark, table):
    table.overwrite(
        create_df(spark, [(1, "a"), (1, "a"), (None, "b")], "n int, s string"), ["n"]
    )
    table.overwrite(spark.range(2))
    mtimes_before = get_file_mtimes(f"{table.path}/data")
    assert table.restore(1) == 3

    reopened = VersionedTable(spark, table.path)
    assert_same_rows(reopened.read(), [(1, "a"), (1, "a"), (None, "b")])
    assert_same_rows(reopened.read(2), [(0,), (1,)])
    assert get_file_mtimes(f"{table.path}/data") == mtimes_before
    with pytest.raises(LookupError):
        table.restore(9)


def test_failed_write_leaves_table_unchanged(spark, table):
    table.overwrite(spark.range(3))
    failing_df = spark.range(50).select(
        expr("IF(id = 49, raise_error('planted'), id)").alias("id")
    )
    with pytest.raises(Exception, match="planted"):
        table.overwrite(failing_df)
    assert table.version_numbers() == [1]
    assert_same_rows(table.read(), [(0,), (1,), (2,)])


def test_concurrent_commit_is_not_overwritten(spark, table):
    with pytest.raises(FileExistsError):
        table.overwrite(spark.range(5), audit=lambda _: table.overwrite(spark.range(1)))
    assert_same_rows(table.read(), [(0,)])


def test_upsert_and_delete_rewrite_only_partitions_with_matching_keys(spark, table):
    rows = [(i, f"part {i // 2}/%") for i in range(6)]
    table.overwrite(create_df(spark, rows, "id int, part string").coalesce(1), ["part"])
    files_before = set(table.read().inputFiles())
    table.upsert(
        create_df(spark, [(0, "new"), (9, "new")], "id int, part string"), "id"
    )
    table.delete(create_df(spark, [(2,), (77,)], "id int"), "id")

    assert_same_rows(table.read(), [(0, "new"), rows[1], *rows[3:], (9, "new")])
    assert len(files_before & set(table.read().inputFiles())) == 1
    assert [len(table.retired_folders(keep)) for keep in (1, 2, 3)] == [2, 1, 0]
    assert all(Path(path).is_dir() for path in table.retired_folders())
    assert table.delete(create_df(spark, [(77,)], "id int"), "id") == 3


def test_version_manifest_does_not_grow_with_file_count(spark, table):
    table.overwrite(
        spark.range(0, 60, 1, 20).selectExpr("id", "id % 3 AS day"), ["day"]
    )
    table.delete(spark.range(1), "id")
    assert len(table.version().paths) == 3 and len(table.read().inputFiles()) > 40
    assert_same_rows(table.read().select("id"), spark.range(1, 60))


def test_upsert_latest_ignores_stale_revisions(spark, table, tmp_path):
    def upsert(*rows):
        rows_with_ids = [(*row, row_id) for row_id, row in enumerate(rows)]
        updates_df = create_df(
            spark, rows_with_ids, "key string, at string, note string, id int"
        )
        publishing.upsert_latest(
            updates_df, table, REVISIONS, "id", str(tmp_path / "keyless")
        )

    upsert(
        ("a", LATE, "old"), ("b", EARLY, "old"), ("c", "N/A", "old"), ("d", EARLY, None)
    )
    updates = [
        ("a", EARLY, "new"),
        ("b", EARLY, "new"),
        ("c", None, "new"),
        ("d", EARLY, None),
    ]
    updates += [
        ("e", LATE, "first"),
        ("e", LATE, "second"),
        ("e", "soon", ""),
        (None, LATE, "?"),
    ]
    upsert(*updates)
    upsert(*updates)

    expected = [
        ("a", LATE, "old", "kept"),
        ("b", EARLY, "new", "updated"),
        ("c", None, "new", "updated"),
        ("d", EARLY, None, "kept"),
        ("e", LATE, "second", "inserted"),
    ]
    assert_same_rows(table.read().drop(publishing.KEY_BUCKET), expected)
    assert table.version_numbers() == [1, 2]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "keyless")), [(None, LATE, "?", 7)]
    )


def test_validation_casts_valid_rows_and_quarantines_invalid_rows_unchanged(
    spark, tmp_path
):
    rows = [("01", "2.5"), (" 1", "x"), (None, None), ("1", "6")]
    raw_df = create_df(spark, rows, "a string, b string")
    rules = [
        ColumnRule("b", "double", max_value=5),
        ColumnRule("a", "bigint", is_required=True),
    ]
    outputs = publishing.validate_and_publish(
        raw_df, rules, str(tmp_path / "t"), str(tmp_path / "q")
    )
    assert_same_rows(outputs.published, [(1, 2.5)])
    assert_same_rows(
        outputs.quarantined, [(" 1", "x", "a"), (None, None, "a"), ("1", "6", "b")]
    )


def test_reprocess_quarantined_publishes_repaired_rows_once(spark, table, tmp_path):
    expected_by_input = {
        ("7", "2.5", EARLY): (7, 2.5, datetime(2025, 1, 1)),
        (" 7 ", "2,5", "03/07/2025 04:24"): (7, 2.5, datetime(2025, 3, 7, 4, 24)),
        ("70.00", None, EARLY): (70, None, datetime(2025, 1, 1)),
        ("7", None, "2025-03-24T01:02:03"): (7, None, datetime(2025, 3, 24, 1, 2, 3)),
        ("7", "NaN", EARLY): None,
        ("7", "", "N/A"): None,
        ("7", "1", "2025-03-24"): None,
        ("7", "1,234", EARLY): None,
        ("7.5", "1", EARLY): None,
        ("TBD", "1", EARLY): None,
        ("7", "1", "31/01/2025"): None,
    }
    rows = [(row_id, *values) for row_id, values in enumerate(expected_by_input)]
    rules = [
        ColumnRule("n", "bigint", is_required=True),
        ColumnRule("x", "double"),
        ColumnRule("t", "timestamp"),
    ]
    raw_df = create_df(spark, rows, "id int, n string, x string, t string")
    quarantined_df = publishing.validate_and_publish(
        raw_df, rules, table.path, str(tmp_path / "q")
    ).quarantined

    assert [
        publishing.reprocess_quarantined(quarantined_df, rules, table, "id")
        for _ in range(2)
    ] == [3, 0]
    assert_same_rows(table.read().drop("id"), filter(None, expected_by_input.values()))
    assert set(table.read(1).inputFiles()) < set(table.read(2).inputFiles())


def test_missing_column_fails_validation_before_any_write(spark, tmp_path):
    with pytest.raises(ValueError, match="missing from the data: absent"):
        publishing.validate_and_publish(
            spark.range(1),
            [ColumnRule("absent")],
            str(tmp_path / "t"),
            str(tmp_path / "q"),
        )
    assert not list_subdirs(tmp_path)


def test_row_count_mismatch_aborts_publish(spark, table, tmp_path, monkeypatch):
    monkeypatch.setattr(parquet, "overwrite", lambda df, _target: df.limit(0))
    raw_df = create_df(spark, [("1",), ("x",)], "a string")
    rules = [ColumnRule("a", "bigint")]
    with pytest.raises(IntegrityError):
        publishing.validate_and_publish(raw_df, rules, table.path, str(tmp_path / "q"))
    assert table.version_numbers() == []


def test_append_unpublished_does_not_rewrite_existing_files(spark, tmp_path):
    target_path = str(tmp_path / "out")
    existing_rows = [(1, 1, "a"), (2, 1, "a"), (3, 1, None)]
    parquet.overwrite(create_df(spark, existing_rows, ROW_SCHEMA), target_path)
    mtimes_before = get_file_mtimes(target_path)
    raw_df = create_df(
        spark, [(4, 2, None), (6, 2, ""), (5, 3, ""), (7, 2, "a")], ROW_SCHEMA
    )
    for _ in range(2):
        publishing.append_unpublished(raw_df, target_path, ["note"], "record_id")
    assert_same_rows(spark.read.parquet(target_path), [*existing_rows, (5, 3, "")])
    assert mtimes_before.items() < get_file_mtimes(target_path).items()


def test_append_missing_writes_only_to_partitions_with_new_rows(spark, tmp_path):
    target_path = str(tmp_path / "out")
    schema = "id int, day date"
    initial_rows = [(1, date(1900, 1, 1)), (2, date(2025, 3, 2)), (3, None)]
    late_rows = [(2, date(2025, 3, 2)), (3, None), (4, None)]
    publishing.append_missing(
        create_df(spark, initial_rows, schema), target_path, "day", "id"
    )
    mtimes_before = get_file_mtimes(target_path)
    for _ in range(2):
        publishing.append_missing(
            create_df(spark, late_rows, schema), target_path, "day", "id"
        )

    assert_same_rows(spark.read.parquet(target_path), [*initial_rows, (4, None)])
    (added_file,) = get_file_mtimes(target_path).items() ^ mtimes_before.items()
    assert parquet.NULL_PARTITION in added_file[0]


def test_append_missing_handles_date_in_julian_gregorian_gap(spark, tmp_path):
    input_df = create_df(spark, [(1, date(1582, 10, 10))], "id int, day date")
    for _ in range(2):
        result_df = publishing.append_missing(
            input_df, str(tmp_path / "out"), "day", "id"
        )
    assert_same_rows(result_df, input_df)
    assert "PartitionFilters: [array_contains" in get_physical_plan(result_df)


def test_compaction_drops_duplicates_from_later_runs_and_merges_files(spark, table):
    day1, day2, day3 = (date(2025, 3, day) for day in (1, 2, 3))
    original_rows = [("a", day1), ("a", day1), (None, day1), ("", day2)]
    duplicate_rows = [("a", day2), (None, day3), ("", day3)]
    input_df = create_df(
        spark, original_rows + duplicate_rows, "note string, run_date date"
    ).repartition(7)
    table.overwrite(input_df, ["run_date"])
    for _ in range(2):
        maintenance.compact(table, ["note"])
        assert_same_rows(table.read(), original_rows)
    assert len(table.read().inputFiles()) == 2 < len(table.read(1).inputFiles())


def test_rows_from_superseded_uploads_are_deleted_and_reported(spark, table):
    noon = datetime(2025, 3, 1, 12)
    uploads = [
        (3, "x", noon),
        (1, "x", noon.replace(hour=13)),
        (4, "y", noon),
        (5, "y", noon),
    ]
    versions_df = file_versions(create_df(spark, uploads, LISTING_SCHEMA))
    rows = [
        (record_id, file_id, "") for record_id, file_id in enumerate([1, 9, 3, 3, 4])
    ]
    table.overwrite(create_df(spark, rows, ROW_SCHEMA))

    report_df = maintenance.delete_superseded(table, versions_df)
    assert_same_rows(report_df, [(3, "x", 1, 2), (4, "y", 1, 1)])
    assert_same_rows(table.read(), rows[:2])
    assert maintenance.delete_superseded(table, versions_df).isEmpty()


@pytest.fixture
def listing_of_live(spark, table):
    """Seed rows aged 59, 31, 30 and 0 days plus one of unknown age, and return the file listing."""
    table.overwrite(
        create_df(spark, [(file_id, file_id, "x") for file_id in range(5)], ROW_SCHEMA)
    )
    arrival_days = {0: (1, 31), 1: (2, 28), 2: (3, 1), 3: (3, 31), 7: (12, 31)}
    uploads = [
        (file_id, "", datetime(2025, *day, 5 * file_id % 24))
        for file_id, day in arrival_days.items()
    ]
    return create_df(spark, uploads, LISTING_SCHEMA)


def test_archive_retry_after_failed_delete_does_not_duplicate_rows(
    spark, table, listing_of_live, tmp_path, monkeypatch
):
    def raise_connection_error(*_args, **_kwargs):
        raise ConnectionError("planted")

    archive_path = str(tmp_path / "archive")
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(table, "delete", raise_connection_error)
        maintenance.archive_old_rows(table, listing_of_live, archive_path)
    archived_counts = [
        maintenance.archive_old_rows(table, listing_of_live, archive_path)
        for _ in range(2)
    ]

    assert archived_counts == [2, 0]
    assert_same_rows(table.read().select("record_id"), [(2,), (3,), (4,)])
    assert_same_rows(spark.read.parquet(archive_path).select("record_id"), [(0,), (1,)])
    assert list_subdirs(archive_path) == [
        "arrival_month=2025-01-01",
        "arrival_month=2025-02-01",
    ]
    assert all(path.endswith(".zstd.parquet") for path in get_file_mtimes(archive_path))


def test_rows_are_not_deleted_if_archived_copy_differs(
    spark, table, listing_of_live, tmp_path
):
    archive_path = str(tmp_path / "archive")
    corrupt_df = create_df(
        spark, [(0, 0, "not x", date(2025, 1, 1))], f"{ROW_SCHEMA}, arrival_month date"
    )
    parquet.overwrite(corrupt_df, archive_path, ["arrival_month"])
    with pytest.raises(IntegrityError):
        maintenance.archive_old_rows(table, listing_of_live, archive_path)
    assert table.read().count() == 5


def test_chunk_metrics_count_each_file_once_across_input_splits(
    spark, tmp_path, configure
):
    input_df = spark.range(0, 40_000, 1, 2).withColumn(
        "chunk_id", expr("IF(id < 10000, 1, 3)")
    )
    writer = input_df.write.option("parquet.block.size", 8192).partitionBy("chunk_id")
    writer.parquet(str(tmp_path / "out"))
    configure("spark.sql.files.maxPartitionBytes", "16384")

    def get_chunk_bytes(chunk_id: int) -> int:
        return sum(
            path.stat().st_size
            for path in tmp_path.glob(f"out/chunk_id={chunk_id}/part-*")
        )

    expected = [
        (1, 10_000, 0.25, 1, get_chunk_bytes(1)),
        (3, 30_000, 0.75, 2, get_chunk_bytes(3)),
    ]
    assert_same_rows(
        storage_reports.chunk_metrics(spark, str(tmp_path / "out")), expected
    )


def test_fragmentation_flags_only_partitions_with_excessive_file_counts(
    spark, tmp_path
):
    write_files(
        tmp_path / "a b" / "day=1", {name: "x" * 10 for name in [*"012", "_SUCCESS"]}
    )
    write_files(tmp_path / "a b" / "day=2", {name: "x" * 60 for name in "012"})
    report_df = storage_reports.fragmentation(
        spark, str(tmp_path / "a b"), file_bytes=100
    )
    assert_same_rows(
        report_df, [("day=1", 3, 30, 1, True), ("day=2", 3, 180, 2, False)]
    )


def test_codecs_preserve_text_and_differ_in_size(spark, tmp_path):
    input_df = spark.range(1000, 3000).select(
        concat(lit("é" * 20), "id").alias("text"), "id"
    )
    report_df = storage_reports.compare_codecs(input_df, str(tmp_path))
    by_codec = {row.codec: row for row in report_df.collect()}
    assert {(row.row_count, row.text_bytes) for row in by_codec.values()} == {
        (2000, 2000 * 44)
    }
    assert (
        by_codec["zstd"].stored_bytes
        < by_codec["snappy"].stored_bytes
        < by_codec["none"].stored_bytes
    )
