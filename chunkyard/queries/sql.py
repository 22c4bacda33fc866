"""Pieces of DuckDB SQL that the statements beside the queries share."""

from collections.abc import Sequence
from itertools import accumulate

from chunkyard.queries.lake import RATING_COLUMNS, RAW_DATASETS, REQUEST_COLUMNS

REQUEST_SELECT_LIST = ", ".join(REQUEST_COLUMNS)
RATING_SELECT_LIST = ", ".join(RATING_COLUMNS)
REQUEST_NAMES_LITERAL = str(list(REQUEST_COLUMNS))

# The five weights that the default seed draws.
DEFAULT_WEIGHTS = (50, 45, 45, 78, 83)

RAW_CELLS = " UNION ALL ".join(
    f"SELECT '{dataset}' AS dataset, '{name}' AS column_name, {name} AS cell FROM {dataset}"
    for dataset, names in RAW_DATASETS.items()
    for name in names
)
RAW_ROWS = " UNION ALL ".join(
    f"SELECT '{dataset}' AS dataset, record_id, file_id FROM {dataset}"
    for dataset in RAW_DATASETS
)


def numbered(
    source: str, order_by: str = "record_id", group_by: str | None = None
) -> str:
    """A subquery of ``source`` with each row's position ``pos`` among the ``n`` of its group."""
    group = f"PARTITION BY {group_by}" if group_by else ""
    return f"""(SELECT *, row_number() OVER ({group} ORDER BY {order_by}) - 1 AS pos,
                          count(*) OVER ({group}) AS n FROM {source})"""


def chunk_id(weights: Sequence[int] = DEFAULT_WEIGHTS) -> str:
    """The chunk of a row of :func:`numbered`."""
    sizes = [
        f" + round_even({weight}::DOUBLE / {sum(weights)} * n, 0)"
        for weight in weights[:-1]
    ]
    return (
        "(1"
        + "".join(f" + (pos >= 0{border})::INT" for border in accumulate(sizes))
        + ")"
    )


def as_timestamp(text: str) -> str:
    """The timestamp that the text strictly spells, else null."""
    form = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
    return f"""CASE WHEN regexp_full_match({text}, '{form}') AND {text} NOT LIKE '0000%'
                    THEN try_strptime({text}, '%Y-%m-%d %H:%M:%S') END"""


def as_bigint(text: str) -> str:
    """The bigint that the text strictly spells, else null."""
    return (
        rf"CASE WHEN regexp_full_match({text}, '-?\d{{1,18}}') THEN {text}::BIGINT END"
    )


def as_double(text: str) -> str:
    """The double that the text strictly spells, else null."""
    return rf"CASE WHEN regexp_full_match({text}, '-?\d{{1,18}}(\.\d+)?') THEN {text}::DOUBLE END"


def as_repaired(text: str, data_type: str) -> str:
    """The value that trimmed text spells in a strict or in a mendable way, else null."""
    if data_type == "bigint":
        return as_bigint(rf"regexp_replace({text}, '\.0+$', '')")
    if data_type == "double":
        return as_double(rf"regexp_replace({text}, ',(..?|....+)$', '.\1')")
    form = r"(\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4})[ T]\d\d(:\d\d){1,2}"
    days = ["%Y-%m-%d", "%m/%d/%Y"]
    times = [" %H:%M:%S", " %H:%M"]
    formats = [day + time for day in days for time in times]
    return f"""CASE WHEN regexp_full_match({text}, '{form}')
                    THEN try_strptime(replace({text}, 'T', ' '), {formats}) END"""


def text_bytes(names: Sequence[str]) -> str:
    """The UTF-8 size of a row's non-null values."""
    return f"strlen(concat({', '.join(names)}))"


def differing_columns(condition: str) -> str:
    """The request columns for which ``condition`` holds, with ``{0}`` standing for the column."""
    cases = [
        f"CASE WHEN {condition.format(name)} THEN '{name}' END"
        for name in REQUEST_COLUMNS
    ]
    return f"concat_ws(',', {', '.join(cases)})"


def latest_requests(source: str, row_id: str) -> str:
    """A subquery of each request's latest row, with its ``revised`` time and ``delivery_count``."""
    return f"""(
        SELECT *, count(*) OVER (PARTITION BY request_key) AS delivery_count
        FROM (SELECT *, coalesce({as_timestamp("updated_at")}, '-infinity') AS revised FROM {source})
        WHERE request_key IS NOT NULL
        QUALIFY rank() OVER (PARTITION BY request_key ORDER BY revised DESC, {row_id} DESC) = 1)"""
