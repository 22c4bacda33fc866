"""Small data lakes for tests. All data is synthetic, including the malformed text."""

import csv
import io
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from chunkyard.queries.lake import RATING_COLUMNS, REQUEST_COLUMNS

ID = pa.int64()
INT = pa.int32()
TEXT = pa.string()
TIME = pa.timestamp("us")
CHUNK_SCHEMA = {
    "run_date": pa.date32(),
    "chunk_id": INT,
    **dict.fromkeys(REQUEST_COLUMNS, TEXT),
}
SCHEMAS = {
    "service_requests": {
        "record_id": ID,
        "file_id": ID,
        **dict.fromkeys(REQUEST_COLUMNS, TEXT),
    },
    "film_ratings": {
        "record_id": ID,
        "file_id": ID,
        **dict.fromkeys(RATING_COLUMNS, TEXT),
    },
    "published_requests": {
        "stored_id": ID,
        "run_date": pa.date32(),
        **dict.fromkeys(REQUEST_COLUMNS, TEXT),
    },
    "csv_lines": {"line_id": ID, "file_id": ID, "line_text": TEXT},
    "user_profiles": {"user_id": ID, "name": TEXT, "age": INT, "salary": pa.float32()},
    "landed_files": {
        "file_id": ID,
        "dataset": TEXT,
        "file_path": TEXT,
        "arrived_at": TIME,
        "declared_rows": ID,
    },
    "upload_events": {
        "event_id": ID,
        "file_id": ID,
        "event_type": TEXT,
        "event_time": TIME,
    },
    "expected_columns": {
        "dataset": TEXT,
        "column_name": TEXT,
        "data_type": TEXT,
        "is_required": pa.bool_(),
        "min_value": pa.float64(),
        "max_value": pa.float64(),
    },
    "split_weights": {"plan_name": TEXT, "chunk_no": INT, "weight": INT},
    "documents": {
        "doc_id": ID,
        "text": TEXT,
        "lang": TEXT,
        "source": TEXT,
        "n_chars": ID,
    },
    "working_chunks": {"work_id": ID, **CHUNK_SCHEMA},
    "published_chunks": {"copy_id": ID, **CHUNK_SCHEMA},
    "lineitem": {
        **dict.fromkeys(["l_orderkey", "l_partkey", "l_suppkey"], ID),
        "l_linenumber": INT,
        **dict.fromkeys(
            ["l_quantity", "l_extendedprice", "l_discount", "l_tax"], pa.float64()
        ),
        **dict.fromkeys(["l_returnflag", "l_linestatus"], TEXT),
        "l_shipdate": TIME,
    },
}

TEXTS = [
    None,
    "",
    " ",
    "a",
    "A",
    " a ",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
]
TEXTS += [
    "two\nlines",
    "\n",
    "cr\r",
    "cr\r\nlf",
    "\t",
    "café",
    "cafe\u0301",
    "null",
    "#x",
]
TEXTS += ["\U0001f600", "\uff5e", "\ufeffmark", "nul\x00", "quoted,\x00nul", "\u2028"]
NUMBERS = [
    None,
    "",
    "7",
    "7",
    "7",
    "07",
    " 7",
    "7\n",
    "-3",
    "+3",
    "1.5",
    "1.",
    "1e3",
    "NaN",
]
NUMBERS += ["9" * 18, "9" * 19, "-0.0", "٣", "46,2", "91.25"]
TIMES = [
    None,
    "",
    "N/A",
    "2025-02-30 10:00:00",
    "2025-03-01 24:00:00",
    "2025-03-01 23:59:60",
]
TIMES += [
    "2025-3-1 10:00:00",
    "2025-03-01T10:00:00",
    "2025-03-01 10:00:00\n",
    "2025-03-01",
]
TIMES += ["1900-01-01 00:00:00", "1582-10-10 12:00:00", "9999-12-31 23:59:59"]
TIMES += ["2025-03-09 02:30:00", "2025-03-09 03:10:00", "2024-02-29 00:00:00"] * 6

HEADERS = [
    list(REQUEST_COLUMNS),
    list(reversed(REQUEST_COLUMNS)),
    [f'"{name.upper()}"' for name in REQUEST_COLUMNS],
    ["\ufeffRequest Key", "status", "STATUS", "", "geo.lat", "back`tick"],
    ["a", "a", "a0", "é", "É"],
    ["description"],
]


def write_lake(lake_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every lake table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        records = [dict(zip(schema, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(schema)),
            lake_dir / f"{name}.parquet",
        )
    return str(lake_dir)


def write_edge_case_lake(lake_dir: Path, seed: int = 0) -> str:
    """Write a skewed lake with signed 64-bit ids; one file, key and row each make up a third."""
    rng = random.Random(seed)
    file_ids = _ids(rng, 30)
    requests = _random_raw_rows(
        rng, [_random_request(rng) for _ in range(500)], file_ids[:14]
    )
    ratings = _random_raw_rows(
        rng, [_random_rating(rng) for _ in range(150)], file_ids[12:24]
    )
    redelivered = [row[2:] for row in ratings if row[1] == file_ids[13]]
    ratings += [
        (i, file_ids[24], *row)
        for i, row in zip(_ids(rng, len(redelivered)), redelivered)
    ]
    published = [rng.choice(requests)[2:] for _ in range(250)] + [
        _random_request(rng) for _ in range(50)
    ]
    listing = [
        _random_listing_row(rng, file_id)
        for file_id in file_ids
        if file_id not in file_ids[3::10]
    ]
    chunks = [
        (date(2025, 3, 1 + n % 3), 1 + n % 4, *row[2:])
        for n, row in enumerate(requests[::9])
    ]
    published_chunks = [*chunks[2:], chunks[2], (date(2025, 3, 1), 9, *chunks[0][2:])]
    tables = {
        "service_requests": requests,
        "film_ratings": ratings,
        "published_requests": [
            (stored_id, date(2025, 3, rng.randint(1, 4)), *row)
            for stored_id, row in zip(_ids(rng, len(published)), published)
        ],
        "csv_lines": _random_csv_lines(rng),
        "user_profiles": [
            _random_user(rng, user_id) for user_id in [7, -3, *_ids(rng, 400)]
        ],
        "landed_files": listing,
        "upload_events": _random_events(rng, listing),
        "expected_columns": [
            ("service_requests", "request_key", "bigint", True, 0.0, math.nan),
            ("service_requests", "latitude", "double", False, math.nan, 90.0),
            ("service_requests", "created_at", "timestamp", True, 1.0, 2.0),
            ("service_requests", "agency", "varchar", True, 1.0, None),
            ("service_requests", "Status", "string", False, None, None),
            ("service_requests", "record_id", "bigint", True, None, None),
            ("elsewhere", "title", "string", True, None, None),
        ],
        "split_weights": [
            *[("wide", 3 * i - 50, rng.randint(-5, 110)) for i in range(700)],
            *[("Wide", i, 1) for i in range(4)],
            ("unusable", 1, 0),
        ],
        "documents": [
            (i, text, rng.choice(TEXTS), text, None) for i, text in enumerate(TEXTS)
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    tables["working_chunks"] = [
        (n, *row) for n, row in enumerate(chunks) if row[0].day != 2
    ]
    tables["published_chunks"] = [
        (-n, *row) for n, row in enumerate(reversed(published_chunks))
    ]
    tables["lineitem"] = [_random_line_item(rng) for _ in range(600)]
    return write_lake(lake_dir, tables)


def _ids(rng: random.Random, count: int) -> list[int]:
    return rng.sample(range(-(2**61), 2**61), count)


def _skewed_choice(rng: random.Random, values: list):
    return values[0] if rng.random() < 1 / 3 else rng.choice(values)


def _random_request(rng: random.Random) -> tuple:
    key = _skewed_choice(rng, ["1", *NUMBERS, *map(str, range(60))])
    timestamps = rng.choices(TIMES, k=3)
    labels = rng.choices(TEXTS, k=6)
    coordinates = [rng.choice([None, "46.2", rng.choice(NUMBERS)]) for _ in range(2)]
    return (
        key,
        *timestamps,
        rng.choice(NUMBERS),
        *labels,
        *coordinates,
        rng.choice(TEXTS),
    )


def _random_rating(rng: random.Random) -> tuple:
    return tuple(
        rng.choice(values)
        for values in (NUMBERS, NUMBERS, TEXTS, NUMBERS, TIMES, TEXTS)
    )


def _random_line_item(rng: random.Random) -> tuple:
    quantity = rng.choice([None, 0.0, -0.0, 0.1 + 0.2, 1e300, math.nan, -math.inf])
    ship_date = rng.choice([None, datetime(2025, 3, 9, 2, 30, 0, 1)])
    flag = _skewed_choice(rng, ["R", *TEXTS[:14]])
    return (
        rng.choice([-1, 2**62]),
        None,
        1,
        1,
        quantity,
        1.0,
        1.0,
        1.0,
        flag,
        "F",
        ship_date,
    )


def _random_raw_rows(
    rng: random.Random, records: list[tuple], file_ids: list[int]
) -> list[tuple]:
    """Return one raw row per record, plus many duplicates of a few records and an all-null row."""
    duplicates = [(None,) * len(records[0]), *records[:3]]
    rows = [(_skewed_choice(rng, file_ids), *record) for record in records]
    rows += [
        (_skewed_choice(rng, file_ids[:4]), *_skewed_choice(rng, duplicates))
        for _ in records
    ]
    return [(record_id, *row) for record_id, row in zip(_ids(rng, len(rows)), rows)]


def _random_listing_row(rng: random.Random, file_id: int) -> tuple:
    delay = timedelta(
        days=_skewed_choice(rng, list(range(50))), microseconds=rng.choice([0, 999_999])
    )
    dataset = rng.choice(["service_requests", "film_ratings", "Film_Ratings"])
    path = _skewed_choice(rng, [f"raw/{i}.csv" for i in range(25)])
    declared_rows = rng.choice([None, 0, 9, 25])
    return (file_id, dataset, path, datetime(2025, 3, 9, 2, 30) + delay, declared_rows)


def _random_events(rng: random.Random, listing: list[tuple]) -> list[tuple]:
    delays = [timedelta(hours=h, microseconds=m) for h in (0, 1) for m in (-1, 0, 1)]
    events = [(0, None, "created", datetime(2025, 3, 9, 3))]
    for event_id, (file_id, _, _, arrived_at, _) in enumerate(
        rng.choices(listing, k=60), 1
    ):
        event_type = rng.choice(["created", "created", "created", "Created", "removed"])
        events.append((event_id, file_id, event_type, arrived_at + rng.choice(delays)))
    return events + events[:10]


def _random_user(rng: random.Random, user_id: int) -> tuple:
    age = rng.choice([None, 17, 61, 18, 60, *range(18, 61)])
    edge_cases = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        29_999.99,
        30_000.0,
        150_000.0,
        150_000.1,
    ]
    typical = 30_000 + 1_500 * (age or 0) + rng.uniform(0, 20_000)
    salary = rng.choice(
        [55_555.555, 55_555.555, typical, typical, typical, rng.choice(edge_cases)]
    )
    return (
        user_id,
        _skewed_choice(rng, ["Ona", "ona", " Ona", "", None, "Bel", "Cy"]),
        age,
        salary,
    )


def _random_csv_lines(rng: random.Random) -> list[tuple]:
    values = [text for text in TEXTS if not set(text or "") & set("\r\n\x00")]

    def make_record(num_fields: int) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(
            rng.choices(values, k=num_fields)
        )
        return buffer.getvalue()

    def make_file_lines(header: list[str], count: int) -> list[str]:
        bad_lines = [
            "",
            " \t",
            ",".join(header),
            'a 6" pipe',
            make_record(len(header) + 1),
            make_record(2),
        ]
        lines = [
            rng.choice([make_record(len(header))] * 9 + bad_lines) for _ in range(count)
        ]
        return [",".join(header), *lines]

    files = [make_file_lines(header, 30) for header in HEADERS]
    files += [
        [
            "",
            *make_file_lines(HEADERS[0], 150),
            '1,"goes on',
            "",
            'and on",x',
            '2,"cut off',
        ]
    ]
    files += [["", " "], [",".join(HEADERS[1])], ["only,a,header"]]
    lines = [
        (file_id, line)
        for file_id, content in zip(_ids(rng, 10), files)
        for line in content
    ]
    return [
        (line_id, *line) for line_id, line in zip(sorted(_ids(rng, len(lines))), lines)
    ]
