"""Spark expressions for building and parsing WARC 1.1 records of web pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    expr,
    get,
    lit,
    lpad,
    make_valid_utf8,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha1,
    sha2,
    struct,
    substring,
    translate,
    unhex,
    when,
)

from chunkyard.llm.corpus import let, stored, sanitize_text
from chunkyard.operators.joins import lookup_join

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_BASE32_NUMERALS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_PAGE_URN = "urn:page:"


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 digest in uppercase Base32, as used in web archives."""

    def hex_to_base32(hex_digest: Column) -> Column:
        chunks = [substring(hex_digest, start, 10) for start in (1, 11, 21, 31)]
        groups = [lpad(conv(chunk, 16, 32), 8, "0") for chunk in chunks]
        return translate(concat(*groups), _BASE32_NUMERALS, _BASE32_ALPHABET)

    return let(sha1(payload), hex_to_base32)


def build_records(
    pages: DataFrame, date: str, min_revisit_bytes: int, scratch: str
) -> DataFrame:
    """Build one row per page with its ``url``, ``digest``, ``is_revisit`` and WARC ``record``."""
    pages = pages.select(
        col("page_id").cast("long"),
        _target_uri().alias("url"),
        sanitize_text("html").cast("binary").alias("payload"),
    ).withColumn("content", unhex(sha2("payload", 256)))
    groups = pages.filter(F.length("payload") >= min_revisit_bytes).groupBy("content")
    original = F.max(struct("page_id", "url")).alias("original")
    groups = groups.agg(original, count("*").alias("n"))
    pages = lookup_join(
        pages, stored(groups.filter("n > 1").drop("n"), scratch), "content"
    )
    is_revisit = expr("original IS NOT NULL AND NOT original.page_id <=> page_id")
    digest = payload_digest(col("payload"))
    pages = pages.withColumns({"is_revisit": is_revisit, "digest": digest})

    def when_revisit(value: Column | str) -> Column:
        return when(col("is_revisit"), value)

    http_headers = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": F.length("payload"),
    }
    body = when_revisit(lit(b"")).otherwise(col("payload"))
    block = concat(_format_headers("HTTP/1.1 200 OK", http_headers), body)
    warc_headers = {
        "WARC-Type": when_revisit("revisit").otherwise("response"),
        "WARC-Record-ID": _format_record_id(col("page_id")),
        "WARC-Date": lit(date),
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Profile": when_revisit(_REVISIT_PROFILE),
        "WARC-Refers-To": when_revisit(_format_record_id(col("original.page_id"))),
        "WARC-Refers-To-Target-URI": when_revisit(col("original.url")),
        "WARC-Refers-To-Date": when_revisit(date),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": F.length(block),
    }
    record = concat(_format_headers("WARC/1.1", warc_headers), block, lit(b"\r\n\r\n"))
    return pages.select("url", "digest", "is_revisit", record.alias("record"))


def split_record(record: bytes) -> tuple[str, str, bytes]:
    """Split a complete record into its WARC headers, HTTP headers (if any) and payload."""
    warc_headers, _, rest = record.partition(b"\r\n\r\n")
    fields = {
        name.strip(): value.strip()
        for name, _, value in (
            line.partition(b":") for line in warc_headers.lower().split(b"\r\n")
        )
    }
    length = int(fields.get(b"content-length", -1))
    if not warc_headers.startswith(b"WARC/") or not 0 <= length <= len(rest):
        raise ValueError("the bytes are no whole WARC record")
    http_headers, payload = b"", rest[:length]
    if fields.get(b"content-type", b"").startswith(b"application/http"):
        http_headers, _, payload = payload.partition(b"\r\n\r\n")
    return (
        warc_headers.decode(errors="replace"),
        http_headers.decode("latin-1"),
        payload,
    )


def parse_record_headers(records: DataFrame) -> DataFrame:
    """Add page metadata columns derived from ``warc_head``, ``http_head`` and ``payload``."""
    warc_headers = col("warc_head")
    http_headers = col("http_head")
    payload = col("payload")
    is_revisit = header(warc_headers, "WARC-Type") == "revisit"
    header_digest = regexp_replace(
        header(warc_headers, "WARC-Payload-Digest"), "^sha1:", ""
    )
    content_length = header(http_headers, "Content-Length").try_cast("long")
    parsed = records.withColumns(
        {
            "page_id": _parse_page_id(header(warc_headers, "WARC-Record-ID")),
            "url": header(warc_headers, "WARC-Target-URI"),
            "record_type": header(warc_headers, "WARC-Type"),
            "refers_to": _parse_page_id(header(warc_headers, "WARC-Refers-To")),
            "payload_bytes": when(is_revisit, content_length).otherwise(
                F.length(payload)
            ),
            "payload_digest": when(is_revisit, header_digest).otherwise(
                payload_digest(payload)
            ),
        }
    )
    return parsed.withColumn("digest_matches", col("payload_digest") == header_digest)


def header(headers: Column, name: str) -> Column:
    """Return the first value of the named header (case-insensitive), or null if it is missing."""
    return get(
        regexp_extract_all(headers, lit(rf"(?i)\r\n{name}:[ \t]*([^\r]*)"), 1), 0
    )


def _format_headers(start_line: str, fields: dict[str, Column]) -> Column:
    """Serialize a header block with its trailing blank line, omitting null fields."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat_ws("\r\n", lit(start_line), *lines, lit("\r\n")).cast("binary")


def _target_uri() -> Column:
    url = coalesce(nullif("url", lit("")), lit("about:blank"))
    for character in "\t\n\v\f\r ":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    return make_valid_utf8(url)


def _format_record_id(page_id: Column) -> Column:
    name = coalesce(page_id.cast("string"), concat(lit("unnamed-"), "digest"))
    return concat(lit(f"<{_PAGE_URN}"), name, lit(">"))


def _parse_page_id(record_id: Column) -> Column:
    return regexp_extract(record_id, rf"^<{_PAGE_URN}(-?\d+)>$", 1).try_cast("long")
