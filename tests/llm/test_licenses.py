"""Test license scanning against a brute-force match of every template at every position."""

import random

from chunkyard.llm import queries
from chunkyard.llm.license_notices import NOTICE_TEMPLATES, LicenseTemplate
from chunkyard.llm.licenses import WORD_POSITION_TOLERANCE, LicenseIndex, scan_licenses
from tests.llm.corpora import make_corpus, make_edge_case_documents, generate_text
from tests.support import assert_matches_sql, get_physical_plan


def collect_license_matches(spark, rows):
    docs = make_corpus(spark, rows)
    return scan_licenses(docs, LicenseIndex.build(docs)).collect()


def brute_force_match(index, tokens):
    token_by_pos = dict(enumerate(tokens))
    for start in range(-10, len(tokens)):
        for template_id, template in enumerate(index.templates):
            words = template.wording.split()
            matched = [
                word
                for i, word in enumerate(words, start)
                if token_by_pos.get(i) == word
            ]
            coverage = sum(map(index.weights.get, matched)) / sum(
                map(index.weights.get, words)
            )
            end = max(start + len(words) + WORD_POSITION_TOLERANCE, 0)
            context = " ".join(tokens[max(start - WORD_POSITION_TOLERANCE, 0) : end])
            has_phrases = all(phrase in context for phrase in template.key_phrases)
            if coverage >= template.min_coverage and has_phrases:
                yield start, template_id, template.label, coverage


def test_family_names_match_sql_without_python_or_shuffle(spark, sample_lake):
    result = queries.license_scan(spark, sample_lake)
    assert_matches_sql(
        result.drop("labels", "score"), sample_lake, queries.LICENSE_FAMILY_NAMES_SQL
    )
    assert not any(
        node in get_physical_plan(result) for node in ("Python", "Arrow", "Exchange")
    )


def test_unusual_spellings_of_family_names_match_sql(spark, tmp_path):
    texts = [
        None,
        "",
        "MIT_LICENSE mit\nlicense",
        "émit license",
        "mit licenses",
        "MİT license",
    ]
    texts += [
        "mit",
        "apache license",
        "General-Public License; Apache (license)",
        "public license mit",
    ]
    make_corpus(spark, list(enumerate(texts))).toPandas().to_parquet(
        tmp_path / "documents.parquet"
    )
    result = queries.license_scan(spark, str(tmp_path)).drop("labels", "score")
    assert_matches_sql(result, str(tmp_path), queries.LICENSE_FAMILY_NAMES_SQL)


def test_rare_word_index_matches_brute_force(spark):
    rng = random.Random(7)
    rows = [
        (n, " ".join(rng.choices("abcde", [30, 9, 4, 2, 1], k=n))) for n in range(60)
    ]
    templates = [
        LicenseTemplate("loose", "a b a d c", ("b a",), 0.5),
        LicenseTemplate("exact", "a a e", (), 1.0),
    ]
    index = LicenseIndex.build(make_corpus(spark, rows), templates)
    assert index.weights["e"] > index.weights["a"] and "a" not in index.rare_postings()
    for row in scan_licenses(make_corpus(spark, rows), index).collect():
        assert list(map(tuple, row.matches)) == list(
            brute_force_match(index, rows[row.doc_id][1].split())
        )


def test_detects_every_notice_unless_key_phrase_is_altered(spark):
    texts = [
        f"{generate_text(n, 9)} {notice.wording.upper()}. {generate_text(-n, 9)}"
        for n, notice in enumerate(NOTICE_TEMPLATES)
    ]
    mit_notice = NOTICE_TEMPLATES[0].wording
    texts += [
        mit_notice.replace("person", "party"),
        mit_notice.replace("free of", "for a"),
    ]
    texts += [
        "Licensed under CC BY-NC 4.0.",
        "under the GNU General Public License, version 3.",
    ]
    *exact, reworded, altered_phrase, cc_by_nc, gpl = sorted(
        collect_license_matches(spark, list(enumerate(texts)))
    )
    assert all(
        notice.label in row.labels and row.score == 1
        for notice, row in zip(NOTICE_TEMPLATES, exact)
    )
    assert reworded.labels == ["mit"] and 0.9 < reworded.score < 1
    assert altered_phrase.labels == [] and altered_phrase.score == 0
    assert cc_by_nc.labels == ["cc-by-nc-4.0"] and gpl.labels == ["gpl", "gpl-3.0"]


def test_edge_case_rows_and_empty_table(spark):
    rows = make_edge_case_documents() + [
        (30, f"{generate_text(1, 100_000)} MIT license")
    ]
    actual = collect_license_matches(spark, rows)
    assert len(actual) == len(rows)
    assert [(row.doc_id, match.start) for row in actual for match in row.matches] == [
        (30, 100_000)
    ]
    assert collect_license_matches(spark, []) == []
