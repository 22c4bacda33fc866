"""Test each CLI command end to end, from argument parsing to stored output."""

import shlex
from datetime import datetime

import pytest

from chunkyard.cli import main
from chunkyard.operators.integrity import IntegrityError
from chunkyard.sources.versioned import VersionedTable
from tests.support import assert_same_rows, list_subdirs, create_df, write_files


@pytest.fixture
def call(spark, tmp_path, capsys):
    """Run a CLI command with ``@`` replaced by ``tmp_path`` and return its stdout."""

    def call_command(command: str) -> str:
        main([arg.replace("@", str(tmp_path)) for arg in shlex.split(command)])
        return capsys.readouterr().out

    return call_command


@pytest.fixture
def store(spark, tmp_path):
    """Write rows as a Parquet dataset under ``tmp_path``."""
    return lambda name, rows, schema: create_df(spark, rows, schema).write.parquet(
        str(tmp_path / name)
    )


@pytest.fixture
def run(spark, tmp_path):
    """Run a CLI command with ``@`` replaced by ``tmp_path`` and return ``@/out`` as a DataFrame."""
    write_files(tmp_path / "raw", {"a.csv": "id,note\n10,x\n9,x\n9,x\n"})

    def run_command(command: str):
        main([arg.replace("@", str(tmp_path)) for arg in shlex.split(command)])
        return spark.read.parquet(str(tmp_path / "out"))

    return run_command


@pytest.mark.parametrize(
    "options, ids",
    [
        ("", ["10", "9", "9"]),
        ("--distinct", ["10", "9"]),
        ("--chunks 1 --types id=int --order-by id --distinct note", [9]),
    ],
)
def test_csv_to_chunks(run, capsys, options, ids):
    assert_same_rows(run(f"csv-to-chunks @/raw @/out {options}").select("id"), zip(ids))
    assert "planned_size" in capsys.readouterr().out


def test_convert(run):
    output_df = run("convert @/raw @/out --chunks 1 --pause 0")
    assert_same_rows(output_df, [("10", "x", 1), ("9", "x", 1)])


def test_repair_copies_unpublished_chunk(run, store, capsys):
    store("working/run_date=2025-03-01/chunk_id=1", [("a",)], "note string")
    assert run("repair @/working @/out").first().note == "a"
    assert "copied" in capsys.readouterr().out


def test_daily_run_appears_in_metrics_and_history(run, capsys):
    assert run("daily @/raw @/working @/out --run-id monday").count() == 3
    run("metrics @/out")
    run("history @/working/history")
    stdout = capsys.readouterr().out
    assert stdout.count("row_share") == 2 and stdout.count("monday") == 3


def test_generate_then_split_and_stage(run, tmp_path):
    assert run("generate-datasets @/out --total 20 --datasets 2").count() == 20
    assert run("generate-users @/out --count 30 --seed 1").count() == 30
    run("stage @/out @/copy --format parquet")
    assert run("split @/copy @/out --order-by user_id --chunks 2").count() == 30
    assert list_subdirs(tmp_path / "out") == ["chunk_id=1", "chunk_id=2"]


def test_ingest(run):
    output_df = run("ingest @/raw @/out @/progress --schema 'id int, note string'")
    assert_same_rows(output_df.select("id", "note"), [(10, "x"), (9, "x"), (9, "x")])


def test_backfill_and_query(run, tmp_path, awkward_lake):
    tables = (
        f"{awkward_lake}/service_requests.parquet {awkward_lake}/landed_files.parquet"
    )
    run(f"backfill {tables} @/out --order-by record_id --days 2025-03-09 2025-03-09")
    assert list_subdirs(tmp_path / "out") == ["run_date=2025-03-09"]
    assert run(f"query integrity_check {awkward_lake} --output @/out").count() == 5


def test_job_failure_propagates(run):
    with pytest.raises(ValueError, match="at least 1"):
        run("csv-to-chunks @/raw @/out --chunks 0")


def test_custom_csv_dialect(run, tmp_path):
    write_files(tmp_path / "semicolons", {"a.csv": "id;note\n1;a,b\n"})
    output_df = run("daily @/semicolons @/working @/out --csv-options sep=;")
    assert_same_rows(output_df.select("id", "note"), [("1", "a,b")])


def test_commands_handle_header_drift(spark, call, tmp_path):
    write_files(
        tmp_path / "raw", {"a.csv": "id,note\n1,x\n2\n", "b.csv": "Note,ID\ny,3\n"}
    )
    drift_report = call("check-headers @/raw --columns id note")
    assert (
        "b.csv" in drift_report
        and "reordered" in drift_report
        and "a.csv" not in drift_report
    )
    assert "too_few_fields" in call("sift-lines @/raw @/accepted @/quarantine")

    call("convert-layouts @/raw @/layouts")
    assert len(list_subdirs(tmp_path / "layouts")) == 3
    call("combine @/raw @/all --columns id note")
    combined_df = spark.read.parquet(str(tmp_path / "all"))
    assert_same_rows(combined_df.select("id", "note"), [("1", "x"), ("3", "y")])
    assert "bigint" in call("profile @/all")


def test_verify_fails_on_missing_row(call, store):
    store("whole", [(1,), (2,)], "id int")
    store("part", [(1,)], "id int")
    call("verify @/whole @/whole --key id")
    with pytest.raises(IntegrityError, match="'lost_rows': 1"):
        call("verify @/whole @/part --key id")


def test_table_maintenance_and_restore(spark, call, store, tmp_path):
    rows = [
        (1, 1, 1, "old"),
        (2, 2, 1, "replaced"),
        (3, 3, 1, "kept"),
        (4, 3, 2, "kept"),
    ]
    store("rows", rows, "record_id bigint, file_id bigint, run int, note string")
    uploads = [(n, path, datetime(2025, 2 * n, 1)) for n, path in enumerate("abb", 1)]
    store(
        "listing", uploads, "file_id bigint, file_path string, arrived_at timestamp_ntz"
    )
    table = VersionedTable(spark, str(tmp_path / "table"))

    call("publish @/rows @/table --folders run")
    call("compact @/table --compared note --run run")
    call("drop-replaced @/table @/listing")
    call("archive @/table @/listing @/archive")
    assert_same_rows(table.read(), [rows[2]])
    assert "arrival_month=2025-02-01" in call("small-files @/archive")

    assert "restore of 1" in call("restore @/table 1")
    assert_same_rows(table.read(), rows)


def test_validate_and_merge(spark, call, store, tmp_path):
    rows = [
        (1, "7", "2025-01-02 00:00:00"),
        (2, "7", "2025-01-01 00:00:00"),
        (3, "x", None),
    ]
    store("rows", rows, "record_id bigint, key string, at string")
    column_spec_ddl = (
        "dataset string, column_name string, data_type string, is_required boolean"
    )
    bounds_ddl = "min_value double, max_value double"
    store(
        "schemas",
        [("demo", "key", "bigint", True, None, None)],
        f"{column_spec_ddl}, {bounds_ddl}",
    )

    call("validate @/rows @/schemas demo @/typed @/rejected")
    typed_df = VersionedTable(spark, str(tmp_path / "typed")).read()
    assert_same_rows(typed_df.select("key"), [(7,), (7,)])

    call("merge @/rows @/latest @/keyless --key key --revised-at at")
    latest_df = VersionedTable(spark, str(tmp_path / "latest")).read()
    assert_same_rows(latest_df.select("key", "at"), [rows[0][1:], rows[2][1:]])
