"""Tests for the daily pipeline, restarts, run history and backfill. All failures are injected."""

from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from chunkyard.plans import chunking, repair, retries, run_history, staging
from chunkyard.plans.backfill import backfill
from chunkyard.plans.daily import DailyPipeline
from chunkyard.queries import storage
from chunkyard.sources import parquet, task_files
from chunkyard.sources.csv import CsvSource, write_csv
from tests.lakes import TEXTS
from tests.support import (
    assert_same_rows,
    counting_tasks,
    get_file_mtimes,
    list_subdirs,
    create_df,
    write_files,
)

STEPS = ["stage", "cut", "publish"]
EXPECTED_PUBLISHED_ROWS = [
    (number, f"line\n{number}", 1 if number < 10 else 2) for number in range(19)
]


@pytest.fixture
def daily(spark, tmp_path, pauses):
    records = [
        f'{row_id},"{text}"' for row_id, text, _ in reversed(EXPECTED_PUBLISHED_ROWS)
    ]
    raw_path = write_files(
        tmp_path / "raw", {"a.csv": "\n".join(["id,text", *records])}
    )
    zone_paths = str(tmp_path / "working"), str(tmp_path / "published")
    return DailyPipeline(
        spark, raw_path, *zone_paths, chunks=2, order_by=["id"], types={"id": "int"}
    )


def finished_steps(pipeline: DailyPipeline) -> list[str]:
    history_df = run_history.read_history(pipeline.spark, pipeline.history)
    return [row.step for row in history_df.orderBy("finished_at").collect()]


def fail_step_once(pipeline: DailyPipeline, step: str) -> None:
    """Patch a step to write partial output and then raise, on its first call only."""
    output_path = {
        "stage": pipeline.staged,
        "cut": pipeline.chunked,
        "publish": pipeline.published,
    }[step]

    def failing_step():
        delattr(pipeline, step)
        partial_df = create_df(pipeline.spark, [(99, 7)], "id int, chunk_id int")
        parquet.overwrite(partial_df, output_path, ["chunk_id"])
        raise ConnectionError("machines lost")

    setattr(pipeline, step, failing_step)


def test_rerun_overwrites_published_data_and_preserves_raw_zone(daily):
    raw_mtimes = get_file_mtimes(daily.raw)
    replace(daily, chunks=5).run()
    assert_same_rows(daily.run(), EXPECTED_PUBLISHED_ROWS)
    assert list_subdirs(daily.published) == ["chunk_id=1", "chunk_id=2"]
    assert get_file_mtimes(daily.raw) == raw_mtimes
    assert finished_steps(daily) == STEPS * 2


@pytest.mark.parametrize("step", STEPS)
def test_retry_skips_finished_steps_and_discards_partial_output(daily, step, pauses):
    fail_step_once(daily, step)
    assert_same_rows(daily.run(), EXPECTED_PUBLISHED_ROWS)
    assert pauses == [5]
    assert finished_steps(daily) == STEPS


def test_failed_split_publishes_nothing_and_resumes_in_new_instance(daily):
    fail_step_once(daily, "cut")
    with pytest.raises(ConnectionError):
        daily.run("monday", retries=0)
    assert not get_file_mtimes(daily.published)
    assert_same_rows(replace(daily).run("monday"), EXPECTED_PUBLISHED_ROWS)
    assert finished_steps(daily) == STEPS


def test_resumed_run_restages_data_overwritten_by_another_run(daily):
    for run_id, step in [("monday", "publish"), ("tuesday", "stage")]:
        fail_step_once(daily, step)
        with pytest.raises(ConnectionError):
            daily.run(run_id, retries=0)
    assert_same_rows(daily.run("monday"), EXPECTED_PUBLISHED_ROWS)
    assert finished_steps(daily) == ["stage", "cut", *STEPS]


def test_failure_is_recorded_even_if_retry_succeeds(daily):
    assert run_history.read_failures(daily.spark, daily.failures).isEmpty()
    fail_step_once(daily, "publish")
    daily.run("monday")
    failures_df = run_history.read_failures(daily.spark, daily.failures)
    expected = [("monday", "publish", "ConnectionError: machines lost")]
    assert_same_rows(failures_df.select("run_id", "step", "error"), expected)


def test_missing_raw_zone_fails_run_and_preserves_published_data(daily, tmp_path):
    daily.run()
    published_mtimes = get_file_mtimes(daily.published)
    with pytest.raises((AnalysisException, FileNotFoundError)):
        replace(daily, raw=str(tmp_path / "absent")).run()
    assert get_file_mtimes(daily.published) == published_mtimes


@pytest.mark.parametrize("data_format", staging.FORMATS)
def test_staging_preserves_values_and_overwrites_target(spark, tmp_path, data_format):
    df = create_df(
        spark, enumerate(text for text in TEXTS if text != ""), "id bigint, text string"
    )
    raw_path = str(tmp_path / "raw")
    working_path = write_files(tmp_path / "working", {"stale": "1,stale"})
    if data_format == "csv":
        write_csv(df, raw_path)
    else:
        df.write.format(data_format).save(raw_path)
    assert (
        staging.stage_dataset(spark, raw_path, working_path, data_format) == df.count()
    )
    assert_same_rows(
        staging.read_dataset(spark, working_path, data_format, df.schema), df
    )


@pytest.mark.parametrize("multiline", [False, True])
@pytest.mark.parametrize("separator", [",", ";"])
def test_copy_preserves_row_order_across_small_and_large_files(
    spark, tmp_path, configure, multiline, separator
):
    configure("spark.sql.files.maxPartitionBytes", "900")
    values_by_file = {"a": range(5), "a.csv": range(5, 700), "a=1.csv": range(700, 710)}
    file_contents = {
        name: "\n".join(
            [f"n{separator}text", *(f'{n}{separator}"x,;"' for n in values)]
        )
        for name, values in values_by_file.items()
    }
    options = {} if separator == "," else {"sep": separator}
    source = CsvSource(
        write_files(tmp_path / "raw", file_contents), None, multiline, options
    )
    staging.copy_files(spark, source.path, str(tmp_path / "copy"))
    df, _ = replace(source, path=str(tmp_path / "copy")).read_in_order(spark)
    assert_same_rows(df, [(str(position), "x,;", position) for position in range(710)])


@pytest.mark.parametrize("source", ["a 1%.csv", "*.csv", ""])
def test_malformed_multi_block_file_is_copied_byte_for_byte(
    spark, tmp_path, configure, monkeypatch, source
):
    configure("spark.sql.files.maxPartitionBytes", "4")
    monkeypatch.setattr(staging, "_BLOCK_BYTES", 7)
    # Synthetic CSV with non-UTF-8 bytes, mixed line endings, ragged rows and an unclosed quote.
    content = b'id,note\r\n1,caf\xe9,EXTRA\n\n2\n3,"open\r,x'
    raw_path = Path(write_files(tmp_path / "raw", {}))
    (raw_path / "a 1%.csv").write_bytes(content)
    assert staging.copy_files(
        spark, str(raw_path / source), str(tmp_path / "copy")
    ) == (5, len(content))
    assert (tmp_path / "copy" / "a 1%.csv").read_bytes() == content


def test_copy_batches_small_files_and_preserves_directory_layout(spark, tmp_path):
    write_files(
        tmp_path / "raw" / "day=1", {f"{n}.csv": f"n\n{n}\n" for n in range(5000)}
    )
    raw_path = str(tmp_path / "raw")
    copy_path = str(tmp_path / "copy")
    with counting_tasks(spark) as task_counts:
        assert staging.copy_files(spark, raw_path, copy_path).row_count == 10_000
    assert sum(task_counts) < 200 and list_subdirs(copy_path) == ["day=1"]
    assert get_file_mtimes(raw_path).keys() <= get_file_mtimes(copy_path).keys()


def test_hadoop_paths_are_converted_to_arrow_uris():
    assert (
        task_files.to_arrow_uri("s3a://lake/raw/a b.csv") == "s3://lake/raw/a%20b.csv"
    )
    assert task_files.to_arrow_uri("file:/raw/1%.csv") == "file:///raw/1%25.csv"


def test_failed_publish_preserves_existing_chunks(spark, tmp_path):
    def write_chunks(count: int) -> str:
        df = spark.range(count).selectExpr(
            f"id + {count}00 AS id", "int(id + 1) AS chunk_id"
        )
        parquet.overwrite(df, str(tmp_path / str(count)), ["chunk_id"] if count else [])
        return str(tmp_path / str(count))

    target_path = str(tmp_path / "published")
    corrupt_path = write_chunks(3)
    previous_rows = staging.publish_chunks(
        spark, write_chunks(5), target_path
    ).collect()
    write_files(tmp_path / "3" / "chunk_id=3", {"z.parquet": "made-up damage"})
    with pytest.raises(Exception, match="z.parquet"):
        staging.publish_chunks(spark, corrupt_path, target_path)
    assert_same_rows(spark.read.parquet(target_path), previous_rows)

    assert_same_rows(
        staging.publish_chunks(spark, write_chunks(2), target_path),
        [(200, 1), (201, 2)],
    )
    assert staging.publish_chunks(
        spark, write_chunks(0), target_path
    ).isEmpty() and not list_subdirs(target_path)
    assert_same_rows(
        staging.publish_chunks(spark, write_chunks(1), target_path), [(100, 1)]
    )


def test_repair_copies_only_mismatched_chunks_and_is_idempotent(spark, tmp_path):
    old_date = date(2025, 3, 1)
    new_date = date(2025, 3, 2)
    schema = "note string, row_id int, run_date date, chunk_id int"
    valid_rows = [("a", new_date, 1), (None, new_date, 1)]
    historical_rows = [("kept", old_date, 1)]
    working_rows = valid_rows + [
        ("b", new_date, 2),
        ("b", new_date, 2),
        ("c", new_date, 2),
        (None, new_date, 3),
        ("e", new_date, 4),
    ]
    mismatched_rows = [
        ("b", new_date, 2),
        ("c", new_date, 2),
        ("c", new_date, 2),
        ("", new_date, 3),
        ("stale", new_date, 5),
    ]
    zone_paths = str(tmp_path / "working"), str(tmp_path / "published")
    for rows, zone_path in zip(
        (working_rows, mismatched_rows + historical_rows + valid_rows[::-1]), zone_paths
    ):
        numbered_rows = [(row[0], row_id, *row[1:]) for row_id, row in enumerate(rows)]
        parquet.overwrite(
            create_df(spark, numbered_rows, schema), zone_path, repair.PARTITION_COLUMNS
        )
    valid_mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes(zone_paths[1]).items()
        if "chunk_id=1" in path
    }

    report_df = repair.repair_publication(spark, *zone_paths, ignored=["row_id"])
    assert_same_rows(
        report_df.drop("run_date"), enumerate(["copied"] * 3 + ["deleted"], 2)
    )
    assert_same_rows(
        spark.read.parquet(zone_paths[1]).drop("row_id"), working_rows + historical_rows
    )
    repaired_mtimes = get_file_mtimes(zone_paths[1])
    assert repair.repair_publication(spark, *zone_paths, ignored=["row_id"]).isEmpty()
    assert (
        valid_mtimes.items()
        < repaired_mtimes.items()
        == get_file_mtimes(zone_paths[1]).items()
    )


def test_unknown_csv_conversion_succeeds_on_retry_once_source_exists(
    spark, tmp_path, monkeypatch
):
    file_contents = {
        "b.csv": "geo.lat,note\n3,c\n1,\n",
        "a.csv": 'geo.lat,note\n1,\n2,"b\nb"\n',
    }
    raw_path = str(tmp_path / "raw")
    target_path = str(tmp_path / "out")
    with pytest.raises(AnalysisException):
        chunking.convert_unknown_csv(spark, raw_path, target_path, pause=0)
    time_stub = SimpleNamespace(
        sleep=lambda _: write_files(tmp_path / "raw", file_contents)
    )
    monkeypatch.setattr(retries, "time", time_stub)
    result = chunking.convert_unknown_csv(spark, raw_path, target_path, [2, 1, 1])
    assert result.rows.columns == [
        "geo.lat",
        "note",
        "chunk_id",
    ] and result.row_counts == [2, 1, 0]
    assert_same_rows(result.rows, [("1", None, 1), ("2", "b\nb", 1), ("3", "c", 2)])


def test_step_is_flagged_only_if_duration_and_throughput_both_regress(spark):
    runs = [(10.0, 1000), (11.0, 1000), (50.0, 5000), (5.0, 10), (60.0, 1000)]
    history_rows = [
        (
            f"day {day}",
            "cut",
            datetime(2025, 1, 1) + timedelta(day),
            seconds,
            row_count,
            10 * row_count,
        )
        for day, (seconds, row_count) in enumerate(runs)
    ]
    report_df = run_history.build_performance_report(
        create_df(spark, history_rows, run_history.HISTORY_SCHEMA)
    )
    assert_same_rows(
        report_df.filter("slower").select("run_id", "usual_seconds"), [("day 4", 19.0)]
    )


def test_performance_report_has_metrics_for_every_step(spark, awkward_lake):
    report = (
        storage.run_performance_report(spark, awkward_lake)
        .orderBy("finished_at")
        .collect()
    )
    assert [(row.step, row.row_count) for row in report] == [
        (step, 1000) for step in STEPS * 2
    ]
    assert all(row.seconds > 0 and row.bytes_per_second > 0 for row in report)
    assert [row.usual_seconds for row in report] == [None] * 3 + [
        r.seconds for r in report[:3]
    ]


@pytest.fixture
def listing(spark):
    arrivals = [(day, datetime(2025, 3, day, 23, 59)) for day in (1, 2, 3)]
    return create_df(spark, arrivals, "file_id bigint, arrived_at timestamp_ntz")


def make_uploads_df(spark, row_counts: dict[int, int]):
    rows = [
        (100 * file_id + n, file_id)
        for file_id, row_count in row_counts.items()
        for n in range(row_count)
    ]
    return create_df(spark, rows, "record_id bigint, file_id bigint")


def test_backfill_preserves_partitions_outside_date_range(spark, listing, tmp_path):
    target_path = str(tmp_path / "out")
    backfill(
        make_uploads_df(spark, {1: 20, 2: 20, 3: 20, 9: 20}),
        listing,
        target_path,
        ["record_id"],
    )
    other_mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes(target_path).items()
        if "03-02" not in path
    }

    run_date = date(2025, 3, 2)
    updated_df = make_uploads_df(spark, {1: 5, 2: 30, 3: 5})
    published_df = backfill(
        updated_df, listing, target_path, ["record_id"], (run_date, run_date)
    )
    assert_same_rows(
        published_df.groupBy("file_id").count(), [(1, 20), (2, 30), (3, 20), (9, 20)]
    )
    assert other_mtimes.items() < get_file_mtimes(target_path).items()


def test_backfill_removes_stale_chunks_when_partition_shrinks(spark, listing, tmp_path):
    target_path = str(tmp_path / "out")
    backfill(
        make_uploads_df(spark, {1: 20, 2: 20, 3: 20, 9: 20}),
        listing,
        target_path,
        ["record_id"],
    )
    published_df = backfill(
        make_uploads_df(spark, {1: 1, 3: 20, 9: 1}), listing, target_path, ["record_id"]
    )
    assert_same_rows(
        published_df.groupBy("file_id").count(), [(1, 1), (2, 20), (3, 20), (9, 1)]
    )
    assert list_subdirs(f"{target_path}/run_date=2025-03-01") == ["chunk_id=5"]


def test_backfill_clears_date_without_source_rows_only_if_requested(
    spark, listing, tmp_path
):
    target_path = str(tmp_path / "out")
    run_date = date(2025, 3, 2)
    backfill(
        make_uploads_df(spark, {1: 20, 2: 20, 3: 20}),
        listing,
        target_path,
        ["record_id"],
    )
    remaining_df = make_uploads_df(spark, {3: 20})
    assert backfill(remaining_df, listing, target_path, ["record_id"]).count() == 60
    published_df = backfill(
        remaining_df, listing, target_path, ["record_id"], (run_date, run_date)
    )
    assert_same_rows(published_df.groupBy("file_id").count(), [(1, 20), (3, 20)])
