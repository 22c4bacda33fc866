"""Test ZIP central directory parsing against ``zipfile``, and WACZ package round trips.

The pages and corrupt archives here are synthetic test data.
"""

import base64
import gzip
import hashlib
import io
import json
import zipfile
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from chunkyard.llm import queries, web_archives, zip_directory
from chunkyard.queries.lake import table
from tests.llm.corpora import generate_text
from tests.support import assert_same_rows, create_df

PAGE_SCHEMA = "page_id long, url string, html string"
REPORT_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]


def build_zip(members: dict[str, bytes], deflated=(), comment=b"") -> bytes:
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as archive:
        archive.comment = comment
        for name, content in members.items():
            archive.writestr(
                name, content, zipfile.ZIP_DEFLATED if name in deflated else None
            )
    return buffer.getvalue()


def expected_records(pages, min_bytes=0):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    for page_id, payload in payloads:
        matching_ids = [
            other_id
            for other_id, other_payload in payloads
            if other_payload == payload and other_id is not None
        ]
        canonical_id = (
            max(matching_ids) if matching_ids and len(payload) >= min_bytes else page_id
        )
        type_and_ref = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield page_id, len(payload), digest, *type_and_ref


def read_all_records(packages):
    return web_archives.read_records(web_archives.read_index(packages))


@pytest.mark.parametrize("zip64", [False, True])
def test_reads_members_from_zip_and_zip64_directories(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 20)
    contents = {
        "a": b"",
        "päge.txt": b"x" * 99,
        "packed": b"y" * 3_000_000,
        "small": b"z",
    }
    data = build_zip(contents, deflated=["packed"], comment=b"PK\x05\x06" + bytes(30))
    assert (b"PK\x06\x06" in data) == zip64
    archive = pa.BufferReader(data)
    members = list(zip_directory.read_members(archive))
    actual = {
        member.name: b"".join(zip_directory.read_blocks(archive, member))
        for member in members
    }
    assert actual == contents
    assert [member.size for member in members] == list(map(len, contents.values()))
    assert list(zip_directory.read_members(pa.BufferReader(build_zip({})))) == []


@pytest.mark.parametrize(
    "damage", [lambda data: data[:-5], lambda data: b"?" + data[1:], lambda _: b""]
)
def test_corrupt_archive_raises(damage):
    with pytest.raises(ValueError):
        list(
            zip_directory.read_members(
                pa.BufferReader(damage(build_zip({"a": b"text"})))
            )
        )


@pytest.mark.parametrize("name", ["index.cdxj", "index.cdxj.gz"])
@pytest.mark.parametrize("size", [0, 1 << 20, (1 << 20) + 1, 30_000_000])
def test_highly_compressed_member_is_decompressed_in_bounded_blocks(name, size):
    content = b"x" * size
    member_data = (
        gzip.compress(content) + gzip.compress(b"") if name.endswith(".gz") else content
    )
    archive = pa.BufferReader(build_zip({name: member_data}, deflated=[name]))
    (member,) = zip_directory.read_members(archive)
    blocks = list(zip_directory.read_blocks(archive, member))
    assert b"".join(blocks) == content and max(map(len, blocks)) <= 1 << 20
    truncated_member = member._replace(stored_bytes=member.stored_bytes - 1)
    with pytest.raises(ValueError, match="cut off"):
        list(zip_directory.read_blocks(archive, truncated_member))


def test_sample_pages_match_expected_records(spark, sample_lake):
    pages = table(spark, sample_lake, "pages").collect()
    assert_same_rows(
        queries.archived_pages(spark, sample_lake), expected_records(pages)
    )


@pytest.mark.parametrize("min_bytes", [0, 5])
def test_edge_case_pages_round_trip(
    spark, tmp_path, monkeypatch, nothing_is_small, min_bytes
):
    monkeypatch.setattr(web_archives, "PACKAGE_RECORDS", 2)
    pages = [(n, f"http://example.com/{n}", "<p>same</p>") for n in range(10, 25)]
    pages += [
        (1, None, None),
        (2, "", ""),
        (None, "!", "<p>same</p>"),
        (None, "u", "only"),
    ]
    pages += [
        (-3, "http://a b/\r\nWARC-Type: revisit", "é😀\x00\r\n\r\nWARC/1.1\r\n")
    ] * 2
    pages += [
        (4, "http://example.com/long", generate_text(1, 600_000)),
        (5, "http://a\x0b/\x0c", "feed"),
    ]
    pages_df = create_df(spark, pages, PAGE_SCHEMA).withColumns(
        {name: lit(1) for name in ("digest", "content")}
    )
    output_dir = str(tmp_path / "a 100% new folder")
    packages = web_archives.write_packages(
        pages_df, output_dir, min_revisit_bytes=min_bytes
    )
    records = read_all_records(packages).collect()
    assert_same_rows(
        [[row[name] for name in REPORT_COLUMNS] for row in records],
        expected_records(pages, min_bytes),
    )
    assert all(row.digest_matches for row in records)
    assert {bytes(row.payload) for row in records} == {
        (page[2] or "").encode() for page in pages
    }
    for path in Path(output_dir).glob("*.wacz"):
        with zipfile.ZipFile(path) as archive:
            for resource in json.loads(archive.read("datapackage.json"))["resources"]:
                checksum = hashlib.sha256(archive.read(resource["path"]))
                assert resource["hash"] == f"sha256:{checksum.hexdigest()}"


def test_resolve_revisits_restores_payloads(spark, tmp_path, nothing_is_small):
    pages = [(n, "u", "<p>same</p>") for n in range(10, 30)] + [
        (29, "u", "<p>same</p>")
    ]
    pages += [
        (1, "u", None),
        (2, "u", ""),
        (3, "u", "own"),
        (4, "u", "gone"),
        (5, "u", "gone"),
    ]
    packages = web_archives.write_packages(
        create_df(spark, pages, PAGE_SCHEMA), str(tmp_path / "archive")
    )
    resolved_df = web_archives.resolve_revisits(
        read_all_records(packages).filter("page_id != 5")
    )
    resolvable_rows = [
        (page_id, html or "") for page_id, _, html in pages if html != "gone"
    ]
    assert_same_rows(
        resolved_df.selectExpr("page_id", "string(payload)"),
        [*resolvable_rows, (4, None)],
    )


def test_reads_third_party_package_using_only_byte_ranges(spark, tmp_path):
    record = b"WARC/1.0\r\nwarc-type: resource\r\ncontent-length:  2\r\n\r\nhi\r\n\r\n"
    entries = [("plain", "a.warc", 4, len(record)), ("spoiled", "a.warc", 0, 4)]
    entries += [
        ("packed", "b.warc.gz", 0, len(gzip.compress(record))),
        ("absent", "c.warc", 0, 1),
    ]
    index_entries = [
        dict(zip(["url", "filename", "offset", "length"], entry)) for entry in entries
    ]
    lines = [
        b"!meta 0 {}\n",
        *(f"key 2025 {json.dumps(entry)}\n".encode() for entry in index_entries),
    ]
    members = {
        "archive/a.warc": b"????" + record,
        "archive/b.warc.gz": gzip.compress(record),
    }
    members["indexes/index.cdx.gz"] = b"".join(map(gzip.compress, lines))
    (tmp_path / "crawl 1.wacz").write_bytes(build_zip(members))

    packages = web_archives.find_packages(spark, str(tmp_path))
    assert {row.name for row in web_archives.list_members(packages).collect()} == set(
        members
    )
    index_df = web_archives.read_index(packages)
    records_df = web_archives.read_records(
        index_df.filter("url IN ('plain', 'packed')")
    )
    assert_same_rows(
        records_df.select("record_type", "payload"), [("resource", b"hi")] * 2
    )
    for url, expected_error in ("spoiled", "no whole WARC record"), (
        "absent",
        "no stored member",
    ):
        with pytest.raises(Exception, match=expected_error):
            web_archives.read_records(index_df.filter(col("url") == url)).collect()


@pytest.mark.parametrize(
    "line",
    [b"garbled", b" CDX N b a m s k r M S V g", b'key 2025 {"filename": "a.warc"}'],
)
def test_malformed_index_line_raises(spark, tmp_path, line):
    members = {"archive/a.warc": b"", "indexes/index.cdx": b"\r\n" + line}
    (tmp_path / "crawl.wacz").write_bytes(build_zip(members))
    with pytest.raises(Exception, match="for the index line"):
        read_all_records(web_archives.find_packages(spark, str(tmp_path))).collect()


def test_empty_table(spark, tmp_path):
    packages = web_archives.write_packages(
        create_df(spark, [], PAGE_SCHEMA), str(tmp_path / "none")
    )
    assert packages.isEmpty() and read_all_records(packages).isEmpty()
