"""Tests for streaming jobs, covering restarts, late data and micro-batch replay."""

import os
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from chunkyard.operators.revisions import RevisionSpec
from chunkyard.sources.versioned import VersionedTable
from chunkyard.streaming import deduplication, ingest, notifications, runner, tables
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    list_subdirs,
    create_df,
    write_files,
)

EVENT_SCHEMA = "file_id bigint, event_type string, event_time timestamp_ntz"
UPLOAD_SCHEMA = "file_id bigint, file_path string, arrived_at timestamp_ntz"
NOON = datetime(2025, 3, 1, 12)
EARLY = "2025-01-01 00:00:00"
LATE = "2025-01-02 00:00:00"


class FileStreamSource:
    """A streaming test source backed by a directory of Parquet files."""

    def __init__(self, spark, source_dir: Path, schema: str):
        self.spark = spark
        self.folder = str(source_dir)
        self.schema = schema

    def drop(self, *rows):
        """Append rows as a single file and return a streaming DataFrame over the directory."""
        create_df(self.spark, rows, self.schema).coalesce(1).write.parquet(
            self.folder, mode="append"
        )
        return self.spark.readStream.schema(self.schema).parquet(self.folder)


@pytest.fixture
def places(tmp_path):
    return str(tmp_path / "target"), str(tmp_path / "progress")


@pytest.fixture
def run_with_replay(monkeypatch):
    """Return a runner that fails a job between batch write and checkpoint commit, then reruns it."""

    def drain_with_failure(stream_df, checkpoint_path, process_batch):
        def process_then_fail(batch_df, batch_label):
            process_batch(batch_df, batch_label)
            raise ConnectionError("planted")

        runner.drain_batches(stream_df, checkpoint_path, process_then_fail)

    def run(job, *args):
        with monkeypatch.context() as patch, pytest.raises(Exception, match="planted"):
            patch.setattr(ingest, "drain_batches", drain_with_failure)
            patch.setattr(tables, "drain_batches", drain_with_failure)
            job(*args)
        return job(*args)

    return run


def test_ingests_only_new_csv_files(spark, tmp_path, places):
    target_path, checkpoint_path = places

    def write_and_ingest(csv_files):
        raw_path = write_files(tmp_path / "raw", csv_files)
        ingest.ingest_new_files(
            spark, raw_path, target_path, "id bigint, note string", checkpoint_path
        )
        return {
            path: mtime
            for path, mtime in get_file_mtimes(target_path).items()
            if path.endswith(".parquet")
        }

    first_mtimes = write_and_ingest({"a.csv": 'id,note\n1," two\n""lines"" "\n2,\n'})
    second_mtimes = write_and_ingest({"b.csv": "id,note\n2,\n", "c.csv": "id,note\n"})
    assert first_mtimes.items() < second_mtimes.items() == write_and_ingest({}).items()
    result_df = spark.read.parquet(target_path).select("id", "note")
    assert_same_rows(result_df, [(1, ' two\n"lines" '), (2, None), (2, None)])


def test_ingests_new_file_with_old_mtime(spark, tmp_path, places):
    for file_id, mtime in [(1, NOON), (2, NOON - timedelta(days=400))]:
        raw_path = write_files(tmp_path / "raw", {f"{file_id}.csv": f"id\n{file_id}\n"})
        os.utime(f"{raw_path}/{file_id}.csv", (mtime.timestamp(), mtime.timestamp()))
        ingest.ingest_new_files(spark, raw_path, places[0], "id int", places[1])
    assert_same_rows(spark.read.parquet(places[0]), [(1,), (2,)])


def test_skips_files_older_than_max_file_age(spark, tmp_path, places):
    for age in (0, 2, 400):
        raw_path = write_files(tmp_path / "raw", {f"{age}.csv": f"age\n{age}\n"})
        os.utime(
            f"{raw_path}/{age}.csv", ((NOON - timedelta(days=age)).timestamp(),) * 2
        )
        ingest.ingest_new_files(
            spark, raw_path, places[0], "age int", places[1], remembered_days=30
        )
    assert_same_rows(spark.read.parquet(places[0]), [(0,), (2,)])


def test_parses_types_consistently_in_small_and_multi_block_files(
    spark, tmp_path, places, configure
):
    configure("spark.sql.files.maxPartitionBytes", "100")
    csv_files = {
        f"{copies}.csv": "n,flag\n" + " 7,yes\n7,true\n" * copies for copies in (1, 500)
    }
    raw_path = write_files(tmp_path / "raw", csv_files)
    ingest.ingest_new_files(
        spark, raw_path, places[0], "n bigint, flag boolean", places[1]
    )
    assert_same_rows(spark.read.parquet(places[0]), [(None, None), (7, True)] * 501)


def test_event_driven_load_prunes_partitions_between_sparse_file_ids(
    spark, tmp_path, places
):
    input_df = create_df(spark, [(10, 1), (90, 9)], "record_id bigint, file_id bigint")
    input_df.write.partitionBy("file_id").parquet(str(tmp_path / "content"))
    write_files(tmp_path / "content" / "file_id=5", {"a.parquet": "made-up damage"})
    content_df = spark.read.schema(input_df.schema).parquet(str(tmp_path / "content"))
    events_df = FileStreamSource(spark, tmp_path / "in", EVENT_SCHEMA).drop(
        (1, "created", NOON), (9, "created", NOON)
    )
    ingest.load_announced_files(events_df, content_df, *places)
    assert_same_rows(runner.read_batches(spark, places[0], content_df.schema), input_df)


def test_upload_is_loaded_once_despite_duplicate_events(
    spark, tmp_path, places, run_with_replay
):
    rows = [(10, 1), (11, 1), (20, 2), (30, 3), (40, 4)]
    content_df = create_df(spark, rows, "record_id bigint, file_id bigint")
    source = FileStreamSource(spark, tmp_path / "in", EVENT_SCHEMA)
    batches = [
        [(1, "created"), (1, "created"), (None, "created"), (2, "removed")],
        [(1, "created"), (1, "removed"), (3, "created"), (9, "created")],
    ]
    for batch in batches:
        events_df = source.drop(*[(*event, NOON) for event in batch])
        run_with_replay(ingest.load_announced_files, events_df, content_df, *places)
    result_df = runner.read_batches(spark, places[0], content_df.schema)
    assert_same_rows(result_df, [(10, 1), (11, 1), (30, 3)])


def test_replayed_upload_batch_is_not_written_twice(
    spark, tmp_path, places, run_with_replay
):
    source = FileStreamSource(spark, tmp_path / "in", "id int, file_id int")
    for batch in ([(2, 1), (1, 1), (3, 2)], [(4, 3), (5, 3)]):
        run_with_replay(
            ingest.split_each_upload, source.drop(*batch), *places, ["id"], [1, 1]
        )
    result_df = runner.read_batches(spark, places[0], "id int, chunk_id int")
    assert_same_rows(result_df, [(1, 1), (2, 2), (3, 2), (4, 1), (5, 2)])
    assert list_subdirs(places[0]) == ["chunk_id=1", "chunk_id=2"]


def test_stream_with_new_checkpoint_does_not_overwrite_earlier_batches(spark, tmp_path):
    target_path = str(tmp_path / "target")
    for i in (1, 2):
        source = FileStreamSource(spark, tmp_path / f"in{i}", "id int, file_id int")
        stream_df = source.drop((i, i))
        ingest.split_each_upload(
            stream_df, target_path, str(tmp_path / f"progress{i}"), ["id"], [1]
        )
    assert_same_rows(spark.read.parquet(target_path).select("id"), [(1,), (2,)])


def test_deduplicates_across_restarts(spark, tmp_path, places):
    source = FileStreamSource(spark, tmp_path / "in", "a string, b string")
    conf_before = dict(spark.conf.getAll)
    batches = [
        [(None, None)] * 500 + [("x", None)],
        [(None, "x"), ("x", None), ("x", ""), (None, None)],
    ]
    for batch in batches:
        deduplication.write_distinct_rows(source.drop(*batch), ["a", "b"], *places)
    assert_same_rows(spark.read.parquet(places[0]), set(batches[0] + batches[1]))
    assert spark.conf.getAll == conf_before


def test_replayed_revision_batch_is_not_counted_twice(
    spark, tmp_path, places, run_with_replay
):
    schema = "key string, at string, id int"
    source = FileStreamSource(spark, tmp_path / "in", schema)
    table = VersionedTable(spark, places[0])
    revision_spec = RevisionSpec("key", "at", ["key", "at"])
    null_key_path = str(tmp_path / "keyless")
    batches = [
        [("a", LATE, 1), ("b", "N/A", 9), ("c", EARLY, 8), (None, LATE, 2)],
        [
            ("a", EARLY, 3),
            ("b", EARLY, 4),
            ("c", EARLY, 5),
            ("d", None, 6),
            (None, None, 7),
        ],
    ]
    for batch in batches:
        stream_df = source.drop(*batch)
        run_with_replay(
            tables.upsert_latest,
            stream_df,
            table,
            revision_spec,
            "id",
            null_key_path,
            places[1],
        )
    expected = [
        ("a", LATE, 1, 2),
        ("b", EARLY, 4, 2),
        ("c", EARLY, 8, 2),
        ("d", None, 6, 1),
    ]
    assert_same_rows(tables.resolve_latest(table.read(), revision_spec, "id"), expected)
    assert_same_rows(
        runner.read_batches(spark, null_key_path, schema),
        [batch[-1] for batch in batches],
    )


def test_small_batch_writes_only_delta_until_compaction_threshold(
    spark, tmp_path, places, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_DELTAS", 2)
    source = FileStreamSource(spark, tmp_path / "in", "key string, at string, id int")
    table = VersionedTable(spark, places[0])
    revision_spec = RevisionSpec("key", "at", ["key", "at"])

    def upsert_and_count_written(keys, updated_at):
        stream_df = source.drop(*[(str(key), updated_at, key) for key in keys])
        tables.upsert_latest(
            stream_df, table, revision_spec, "id", str(tmp_path / "keyless"), places[1]
        )
        return spark.read.parquet(
            f"{table.path}/data/{table.version().paths[-1]}"
        ).count()

    batches = (range(5000), EARLY), (range(0, 5000, 500), LATE), ([0], EARLY)
    assert [upsert_and_count_written(*batch) for batch in batches] == [5000, 10, 5000]
    assert_same_rows(
        table.read().filter("id < 2"), [("0", LATE, 0, 3), ("1", EARLY, 1, 1)]
    )


def test_fault_counts_are_updated_after_each_batch(
    spark, tmp_path, places, run_with_replay
):
    source = FileStreamSource(
        spark, tmp_path / "in", "file_id bigint, key string, at string"
    )
    listing_df = create_df(
        spark, [(1, "", NOON + timedelta(minutes=59))], UPLOAD_SCHEMA
    )
    table = VersionedTable(spark, places[0])
    job_args = listing_df, table, "key", "at", places[1]

    tables.count_faults(source.drop((1, None, "N/A")), *job_args)
    assert_same_rows(table.read(), [(NOON, 1, 1, 1, 1, True)])
    stream_df = source.drop(*[(1, "k", LATE)] * 19, (2, "k", None))
    run_with_replay(tables.count_faults, stream_df, *job_args)
    assert_same_rows(
        table.read(), [(NOON, 20, 1, 1, 1, False), (None, 1, 0, 1, 1, True)]
    )


def test_alerts_fire_after_grace_period_and_clear_on_late_notifications(
    spark, tmp_path, places, run_with_replay
):
    upload_source = FileStreamSource(spark, tmp_path / "u", UPLOAD_SCHEMA)
    event_source = FileStreamSource(spark, tmp_path / "e", EVENT_SCHEMA)
    deadline = NOON + timedelta(hours=1)
    epsilon = timedelta(microseconds=1)

    def run_and_get_alert_ids(new_uploads, new_events, as_of):
        streams = upload_source.drop(*new_uploads), event_source.drop(*new_events)
        alerts_df = run_with_replay(
            notifications.watch_notifications, *streams, *places, as_of
        )
        return sorted(row.file_id for row in alerts_df.collect())

    initial_uploads = [(1, "a", NOON), (2, "b", NOON), (3, "c", deadline)]
    initial_events = [(2, "created", NOON - epsilon), (4, "created", NOON)]
    assert run_and_get_alert_ids(
        initial_uploads, initial_events, as_of=deadline + epsilon
    ) == [1, 2]
    late_events = [(1, "created", deadline), (2, "created", deadline + epsilon)]
    assert run_and_get_alert_ids([(4, "d", NOON)], late_events, as_of=None) == [2, 3]


def test_duplicate_notifications_for_matched_upload_are_not_kept_in_state(
    spark, tmp_path, places, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_DELTAS", 1)
    uploads_df = FileStreamSource(spark, tmp_path / "u", UPLOAD_SCHEMA).drop(
        (1, "a", NOON)
    )
    event_source = FileStreamSource(spark, tmp_path / "e", EVENT_SCHEMA)
    for _ in range(3):
        events_df = event_source.drop((1, "created", NOON), (1, "created", NOON))
        assert notifications.watch_notifications(
            uploads_df, events_df, *places
        ).isEmpty()
    assert VersionedTable(spark, f"{places[1]}/open_items").read().isEmpty()
