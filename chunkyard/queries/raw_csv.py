"""Validation and conversion of uploaded CSV files stored as unparsed lines."""

from pyspark.sql import DataFrame, SparkSession

from chunkyard.operators.csv_lines import detect_header_drift
from chunkyard.plans import csv_repair
from chunkyard.queries import sql
from chunkyard.queries.lake import REQUEST_COLUMNS, read_table_parallel, table
from chunkyard.scratch import new_scratch_path

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_NORMALIZED_COLUMNS_SQL = str([column.replace("_", "") for column in REQUEST_COLUMNS])

PARSED_LINES_SQL = rf"""
filled AS (SELECT * FROM csv_lines WHERE regexp_matches(line_text, '[^\x00-\x20]')),
headers AS (
    SELECT file_id, min(line_id) AS header_id, arg_min(line_text, line_id) AS header
    FROM filled GROUP BY file_id),
named AS (
    SELECT *, [lower(regexp_replace(piece, '[^A-Za-z0-9]', '', 'g'))
               FOR piece IN string_split(header, ',')] AS folded
    FROM headers),
split AS (
    SELECT *, regexp_extract_all(',' || line_text, ',{_FIELD_PATTERN}', 1) AS written
    FROM filled JOIN named USING (file_id) WHERE line_id > header_id),
parsed AS (
    SELECT *,
           [nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
            FOR f IN written] AS fields,
           CASE WHEN line_text = header THEN 'repeated_header'
                WHEN NOT regexp_full_match(line_text, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*') THEN 'bad_quoting'
                WHEN len(written) < len(folded) THEN 'too_few_fields'
                WHEN len(written) > len(folded) THEN 'too_many_fields' END AS reason
    FROM split)
"""


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each file's header with the expected service request columns."""
    return detect_header_drift(table(spark, data_dir, "csv_lines"), REQUEST_COLUMNS)


CSV_HEADER_DRIFT_SQL = f"""
WITH {PARSED_LINES_SQL},
every_file AS (
    SELECT file_id, coalesce(folded, []) AS found
    FROM (SELECT DISTINCT file_id FROM csv_lines) LEFT JOIN named USING (file_id))
SELECT file_id, len(found)::INT AS name_count,
       coalesce(array_to_string([c FOR c IN {sql.REQUEST_NAMES_LITERAL}
                                 IF NOT list_contains(found, replace(c, '_', ''))], ','), '')
           AS missing_columns,
       len([f FOR f IN found IF NOT list_contains({_NORMALIZED_COLUMNS_SQL}, f)])::INT AS unexpected_count,
       CASE WHEN found = {_NORMALIZED_COLUMNS_SQL} THEN 'same'
            WHEN list_sort(found) = list_sort({_NORMALIZED_COLUMNS_SQL}) THEN 'reordered'
            ELSE 'different' END AS verdict
FROM every_file
"""


def csv_union_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the valid lines of all files, matching columns by name."""
    lines_df = read_table_parallel(spark, data_dir, "csv_lines")
    target_path = new_scratch_path(spark, "by-header")
    return csv_repair.union_by_header(lines_df, REQUEST_COLUMNS, target_path).rows


_VALUES_BY_NAME_SQL = ", ".join(
    f"fields[list_position(folded, '{column.replace('_', '')}')] AS {column}"
    for column in REQUEST_COLUMNS
)
CSV_UNION_BY_HEADER_SQL = f"""
WITH {PARSED_LINES_SQL}
SELECT line_id, file_id, {_VALUES_BY_NAME_SQL} FROM parsed WHERE reason IS NULL
"""


def csv_malformed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed lines and return them with their location and rejection reason.

    A permissive read would pad, truncate or misparse these lines.
    """
    lines_df = table(spark, data_dir, "csv_lines")
    accepted_path = new_scratch_path(spark, "accepted")
    quarantine_path = new_scratch_path(spark, "quarantine")
    malformed_df = csv_repair.quarantine_malformed(
        lines_df, accepted_path, quarantine_path
    )
    return malformed_df.select("line_id", "file_id", "line_no", "reason", "line_text")


CSV_MALFORMED_QUARANTINE_SQL = f"""
WITH {PARSED_LINES_SQL}
SELECT line_id, p.file_id, pos + 1 AS line_no, reason, p.line_text
FROM parsed p JOIN {sql.numbered("csv_lines", "line_id", "file_id")} USING (line_id)
WHERE reason IS NOT NULL
"""


def csv_convert_by_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the files to one dataset per distinct header and list each dataset's columns."""
    lines_df = read_table_parallel(spark, data_dir, "csv_lines")
    return csv_repair.convert_by_layout(
        lines_df, new_scratch_path(spark, "layouts")
    ).rows


CSV_CONVERT_BY_LAYOUT_SQL = f"""
WITH {PARSED_LINES_SQL},
layouts AS (
    SELECT header, min(file_id) AS layout_id, count(*) AS file_count,
           string_split(replace(replace(header, '"', ''), chr(65279), ''), ',') AS pieces
    FROM headers GROUP BY header),
pieces AS (SELECT *, unnest(pieces) AS piece, unnest(range(len(pieces))) AS place FROM layouts),
listed AS (
    SELECT *, CASE WHEN piece = '' THEN '_c' || place
                   WHEN count(*) OVER same_name > 1 THEN piece || place
                   ELSE piece END AS column_name
    FROM pieces
    WINDOW same_name AS (PARTITION BY layout_id, translate(
        piece, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')))
SELECT layout_id, place::INT AS column_pos, column_name, file_count,
       count(line_id) AS row_count, count(fields[place + 1]) AS filled_count
FROM listed LEFT JOIN (SELECT * FROM parsed WHERE reason IS NULL) USING (header) GROUP BY ALL
"""
