"""Test CSV reading and writing. The malformed lines here are synthetic test data."""

import csv
import io
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring_index

from chunkyard.functions import csv_text
from chunkyard.plans import csv_repair
from chunkyard.sources.csv import CsvSource, read_lines, write_csv
from tests.lakes import TEXTS
from tests.support import (
    assert_same_rows,
    list_subdirs,
    create_df,
    get_physical_plan,
    write_files,
)

LINE_SCHEMA = "line_id bigint, file_id bigint, line_text string"


def make_lines_df(spark, *files: list[str]):
    file_lines = [
        (file_id, line) for file_id, lines in enumerate(files, 1) for line in lines
    ]
    return create_df(
        spark,
        [(line_id, *line) for line_id, line in enumerate(file_lines)],
        LINE_SCHEMA,
    )


def test_single_line_mode_is_permissive(spark, tmp_path):
    cases = {
        "007,Ghent,plain": ("007", "Ghent", "plain"),
        '2,,""': ("2", None, None),
        '3,"Liege, BE", pad ': ("3", "Liege, BE", " pad "),
        "4,short": ("4", "short", None),
        "5,a,b,extra": ("5", "a", "b"),
        '6,a 6" pipe,"say ""hi"", ok"': ("6", 'a 6" pipe', 'say "hi", ok'),
        '7,m,"never closed': ("7", "m", "never closed"),
        "id,city,note": ("id", "city", "note"),
    }
    raw_dir = write_files(
        tmp_path / "raw", {"a.csv": " \nid,city,note\n\t\n" + "\n".join(cases)}
    )
    assert_same_rows(CsvSource(raw_dir).read(spark), cases.values())


def test_reads_custom_dialect_with_options(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        'id;note\n1;"caf\xe9 \\"Ona\\"; open"\n'.encode("latin-1")
    )
    dialect = {"sep": ";", "escape": "\\", "encoding": "iso-8859-1"}
    df = CsvSource(str(tmp_path), options=dialect).read(spark)
    assert_same_rows(df, [("1", 'caf\xe9 "Ona"; open')])


def test_preserves_file_order_across_input_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "700")
    values_by_file = {
        "b.csv": range(2000, 2003),
        "a.csv": range(2000),
        "c.csv": range(2003, 2500),
    }
    file_contents = {
        name: "\n".join(["n", *map(str, values)])
        for name, values in values_by_file.items()
    }
    source = CsvSource(write_files(tmp_path / "raw", file_contents))
    df, row_count = source.read_in_order(spark)
    assert_same_rows(df, [(str(position), position) for position in range(2500)])
    assert row_count == 2500


def test_preserves_file_order_when_parallelism_changes(spark, tmp_path, configure):
    configure("spark.sql.files.openCostInBytes", "1")
    raw_dir = write_files(
        tmp_path / "raw", {"a.csv": "\n".join(["n", *map(str, range(3000))])}
    )
    df, _ = CsvSource(raw_dir).read_in_order(spark)
    configure("spark.sql.leafNodeDefaultParallelism", "3")
    assert_same_rows(df, [(str(position), position) for position in range(3000)])
    assert df.sparkSession is spark


def test_preserves_file_order_without_broadcast(spark, tmp_path, nothing_is_small):
    raw_dir = write_files(tmp_path / "raw", {"b.csv": "n\nc", "a.csv": "n\na\nb"})
    df, _ = CsvSource(raw_dir).read_in_order(spark)
    assert_same_rows(df, zip("abc", range(3)))
    assert "Broadcast" not in get_physical_plan(df)


def test_file_modified_between_scans_raises(spark, tmp_path):
    df, _ = CsvSource(write_files(tmp_path, {"a.csv": "n\n123\n"})).read_in_order(spark)
    write_files(tmp_path, {"a.csv": "n\n1\n3\n"})
    with pytest.raises(Exception, match="a.csv changed while it was being read"):
        df.collect()


@pytest.mark.parametrize("width", [1, 3])
def test_values_round_trip(spark, tmp_path, width):
    rng = random.Random(width)
    rows = [(text, *rng.choices(TEXTS, k=width - 1)) for text in TEXTS]
    schema = ", ".join(f"c{index} string" for index in range(width))
    write_csv(create_df(spark, rows, schema), str(tmp_path / "out"))
    expected = [tuple(value or None for value in row) for row in rows]
    assert_same_rows(
        CsvSource(str(tmp_path / "out"), multiline=True).read(spark), expected
    )


def random_file(rng: random.Random, num_records: int) -> str:
    def random_field() -> str:
        if rng.random() < 0.5:
            return rng.choice(["", " ", "x", 'x"', ' "x', 'x""', "\\"])
        parts = rng.choices(
            ["\n", "\n\n", '""', ",", "x", ',""', "\\"], k=rng.choice([0, 2, 60])
        )
        return '"' + "".join(parts) + '"'

    body = [
        ",".join(random_field() for _ in range(rng.randint(1, 4)))
        for _ in range(num_records)
    ]
    return "\n".join(['\n"a\n",b,c', *body, rng.choice(["", 'x,"cut\n\noff'])])


def test_multiline_read_matches_stdlib_csv_reader(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "400")
    rng = random.Random(3)
    file_contents = {
        f"{size}.csv": random_file(rng, size) for size in (0, 5, 20, 150, 400)
    }
    expected = [
        (*[value or None for value in (record + [""] * 3)[:3]], name, record_number)
        for name, text in file_contents.items()
        for record_number, record in enumerate(
            filter(None, csv.reader(io.StringIO(text)))
        )
        if record_number
    ]
    source = CsvSource(write_files(tmp_path / "raw", file_contents), "abc", True)
    records_df = source.read_by_file(spark)
    actual_df = records_df.withColumn(
        "file_path", substring_index("file_path", "/", -1)
    )
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize("broadcast", [True, False])
def test_value_can_span_input_splits_that_share_tasks(
    spark, tmp_path, configure, request, broadcast
):
    if not broadcast:
        request.getfixturevalue("nothing_is_small")
    configure("spark.sql.files.maxPartitionBytes", "16")
    configure("spark.sql.files.maxPartitionNum", "3")
    values = ["a line\n" * 40, "\n", '""\n' * 30, "x", '\n",\n' * 9]
    records = ["\n" * 50 + '"a header\nthat fills\nseveral blocks"']
    records += ['"' + value.replace('"', '""') + '"' for value in values]
    raw_dir = write_files(tmp_path / "raw" / "day=3", {"a.csv": "\n".join(records)})
    source = CsvSource(raw_dir.removesuffix("day=3"), ["value"], multiline=True)
    df, _ = source.read_in_order(spark)
    assert_same_rows(
        df, [(value, 3, position) for position, value in enumerate(values)]
    )


@pytest.mark.parametrize(
    "text, records",
    [
        (
            'a,b\r\n1,"x\ny"\r\n\r\n2,z\r\n3,\r\n',
            [("1", "x\ny"), ("2", "z"), ("3", None)],
        ),
        ("a,b\r1,x\r2,y\r", [("1", "x"), ("2", "y")]),
        ('a,b\r\n1,"x\r\ny"\r\n', [("1", "x\ny")]),
        ('a,b\n1,"x"y\n', [("1", '"x"y')]),
        ('a,b\n1,"', [("1", '"')]),
    ],
)
def test_read_result_is_independent_of_split_size(
    spark, tmp_path, configure, text, records
):
    source = CsvSource(write_files(tmp_path / "raw", {"a.csv": text}), multiline=True)
    for split_size in ("128m", "1"):
        configure("spark.sql.files.maxPartitionBytes", split_size)
        df, _ = source.read_in_order(spark)
        assert_same_rows(
            df, [(*record, position) for position, record in enumerate(records)]
        )
    assert get_physical_plan(source.read(spark)).count("FileScan") == 1


def test_parses_very_long_line_without_truncation(spark):
    value = 'a,"' * 200_000
    line = ",".join(['"' + value.replace('"', '""') + '"', *["x"] * 30_000])
    text_col = col("text")
    parsed_df = create_df(spark, [(line,)], "text string").select(
        csv_text.has_valid_quoting(text_col),
        F.size(csv_text.parse_csv_line(text_col)),
        csv_text.parse_csv_line(text_col)[0],
    )
    assert tuple(parsed_df.first()) == (True, 30_001, value)


def test_union_by_header_combines_files_on_disk(spark, tmp_path):
    file_contents = {
        "a.csv": "\nId,Note\n1,x\n2\n",
        "b.csv": '"note",extra,I_D\n"y,""z""",0,3\n',
    }
    lines_df = read_lines(spark, write_files(tmp_path / "raw", file_contents))
    result = csv_repair.union_by_header(
        lines_df, ["id", "note", "absent"], str(tmp_path / "out")
    )
    assert_same_rows(
        result.rows.drop("file_id"), [(3, "1", "x", None), (2, "3", 'y,"z"', None)]
    )
    assert result.lines_left_out == 1


def test_quarantines_malformed_lines_with_first_matching_reason(spark, tmp_path):
    lines_df = make_lines_df(
        spark, ["", "a,b", "1,2", "a,b", '"1"x', "1", '"1,2",3,4', " ", '"1,\\",2']
    )
    accepted_path = str(tmp_path / "accepted")
    quarantine_path = str(tmp_path / "quarantine")
    malformed_df = csv_repair.quarantine_malformed(
        lines_df, accepted_path, quarantine_path
    )
    reasons = ["repeated_header", "bad_quoting", "too_few_fields", "too_many_fields"]
    assert_same_rows(malformed_df.select("line_no", "reason"), enumerate(reasons, 4))
    assert_same_rows(
        spark.read.parquet(accepted_path).select("line_text"), [("1,2",), ('"1,\\",2',)]
    )


def test_writes_dataset_per_layout_with_header_column_names(spark, tmp_path):
    lines_df = make_lines_df(
        spark,
        ['\ufeff"Created At",geo.lat,', "1,2,3", "short"],
        ["a,A,a0"],
        ['\ufeff"Created At",geo.lat,', ',"",6'],
    )
    result = csv_repair.convert_by_layout(lines_df, str(tmp_path))
    assert list_subdirs(tmp_path) == ["catalogue", "layout_1", "layout_2"]
    assert result.lines_left_out == 1

    shared_header_df, duplicate_columns_df = (
        spark.read.parquet(str(tmp_path / f"layout_{n}")) for n in (1, 2)
    )
    assert shared_header_df.columns == ["Created At", "geo.lat", "_c2"]
    assert_same_rows(shared_header_df, [("1", "2", "3"), (None, None, "6")])
    assert (
        duplicate_columns_df.columns == ["a0", "A1", "a0_"]
        and duplicate_columns_df.isEmpty()
    )


def test_rerunning_conversion_leaves_one_dataset_per_header(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_repair, "PENDING_LAYOUTS", 1)
    csv_repair.convert_by_layout(
        make_lines_df(spark, [], ["a,b", "1,2"], ["c"]), str(tmp_path)
    )
    csv_repair.convert_by_layout(
        make_lines_df(spark, ["a,b", "3,4"], ["a,b", "1,2"], ["c"]), str(tmp_path)
    )
    assert list_subdirs(tmp_path) == ["catalogue", "layout_1", "layout_3"]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "layout_1")), [("1", "2"), ("3", "4")]
    )
