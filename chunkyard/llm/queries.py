"""Queries that run the corpus operators on a directory of tables with production settings.

The directory contains ``documents``, their ``labels`` and web ``pages``. Where plain SQL can
express a result or its fixed part, the DuckDB reference SQL is defined next to the query.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_size,
    col,
    crc32,
    expr,
    sha2,
    size,
    sort_array,
)

from chunkyard.llm import quality, toxicity, web_archives
from chunkyard.llm.corpus import extract_words
from chunkyard.llm.license_notices import FAMILY_NAME_TEMPLATES, NOTICE_TEMPLATES
from chunkyard.llm.licenses import LicenseIndex, scan_licenses
from chunkyard.llm.near_duplicates import group_near_duplicates
from chunkyard.llm.packing import pack_documents
from chunkyard.llm.pieces import PieceModel
from chunkyard.llm.repeats import find_repeats
from chunkyard.llm.tokens import vocabulary_path
from chunkyard.queries.lake import table
from chunkyard.scratch import new_scratch_path

# Vocabulary files in the tokenizer directory, and the EOS token id for packed documents.
PACKING_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
END_OF_DOCUMENT = 2


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout split used for toxicity evaluation."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 85% Jaccard similarity and flag the one to keep in each cluster."""
    return group_near_duplicates(table(spark, data_dir, "documents"), min_percent=85)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack tokenised documents into training sequences and return the location of each piece."""
    docs = table(spark, data_dir, "documents")
    pieces = pack_documents(docs, vocabulary_path(PACKING_VOCABULARY), END_OF_DOCUMENT)
    checksum = crc32("ids").alias("ids_crc32")
    location_cols = ["sequence_id", "offset"]
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", *location_cols
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, training without held-out labels."""
    docs = table(spark, data_dir, "documents")
    labels = table(spark, data_dir, "labels")
    model = toxicity.fit_from_documents(docs, labels.filter(~is_held_out()))
    return toxicity.score_documents(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "spans",
    )


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a segmentation of each document and check that it round-trips to the original text."""
    model = PieceModel.load(vocabulary_path(PIECE_VOCABULARY))
    text = col("text")
    encoded = table(spark, data_dir, "documents").select(
        "doc_id",
        sha2(text, 256).alias("text_sha256"),
        model.encode(text, col("doc_id")).alias("ids"),
    )
    decoded = encoded.withColumn("decoded_sha256", sha2(model.decode(col("ids")), 256))
    return decoded.select(
        "doc_id",
        "ids",
        array_size("ids").cast("long").alias("n_pieces"),
        "decoded_sha256",
        expr("decoded_sha256 <=> text_sha256 AS round_trip"),
    )


LICENSE_FAMILY_NAMES_SQL = r"""
WITH split AS (
  SELECT doc_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM documents),
listed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
named AS (
  SELECT doc_id, place, CASE
    WHEN word IN ('mit', 'apache') AND lead(word) OVER text = 'license' THEN word
    WHEN word = 'general' AND lead(word) OVER text = 'public'
      AND lead(word, 2) OVER text = 'license' THEN 'gpl' END AS label
  FROM listed WINDOW text AS (PARTITION BY doc_id ORDER BY place))
SELECT doc_id, len(words) AS n_words, count(label) AS n_base,
  min(place) AS first_word, max(place) AS last_word,
  coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN (FROM named WHERE label IS NOT NULL) USING (doc_id)
GROUP BY doc_id, len(words)
"""


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions of licence family names and all notices found in each document."""
    docs = table(spark, data_dir, "documents")
    scanned = scan_licenses(
        docs, LicenseIndex.build(docs, FAMILY_NAME_TEMPLATES + NOTICE_TEMPLATES)
    )
    family_matches = F.filter(
        "matches", lambda match: match["template"] < len(FAMILY_NAME_TEMPLATES)
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size(family_matches).cast("long").alias("n_base"),
        array_min(family_matches["start"]).cast("long").alias("first_word"),
        array_max(family_matches["start"]).cast("long").alias("last_word"),
        array_join(sort_array(array_distinct(family_matches["label"])), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


QUALITY_BASE_RULES_SQL = r"""
WITH split AS (
  SELECT doc_id, whole, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
    [line FOR line IN string_split(whole, chr(10))
      IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
  FROM (SELECT doc_id, coalesce(text, '') AS whole FROM documents)),
listed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
windows AS (
  SELECT doc_id, place,
    word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS three
  FROM listed WINDOW text AS (PARTITION BY doc_id ORDER BY place)),
twice AS (
  FROM windows WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1),
covered AS (
  SELECT doc_id, count(DISTINCT place + step) AS repeated
  FROM twice, range(3) steps(step) GROUP BY 1)
SELECT doc_id, len(words) AS n_words,
  length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
  len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
  len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(repeated, 0) AS n_repeat_words,
  n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the base and learned rules."""
    docs = table(spark, data_dir, "documents")
    labels = table(spark, data_dir, "labels")
    evaluated = quality.evaluate_quality(docs, quality.fit_rules(docs, labels))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "rule")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages in ZIP-packaged WARC files, and read every record back by byte range."""
    pages = table(spark, data_dir, "pages")
    packages = web_archives.write_packages(
        pages, new_scratch_path(spark, "web-archive")
    )
    records = web_archives.read_records(web_archives.read_index(packages))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


REPEATED_PASSAGES_SQL = r"""
WITH split AS (
  SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
  FROM documents),
listed AS (
  SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place,
    unnest([array_to_string(words[i + 1:i + 20], ' ') FOR i IN range(len(words))]) AS passage
  FROM split),
judged AS (
  SELECT doc_id, place, word,
    place + 20 <= n AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS again
  FROM listed),
covered AS (
  SELECT *, bool_or(again) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed
  FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
  sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that duplicate an earlier passage and hash the remaining text."""
    deduplicated = find_repeats(table(spark, data_dir, "documents"))
    retained_text = array_join(extract_words(col("text")), " ")
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2(retained_text, 256).alias("kept_sha256")
    )
