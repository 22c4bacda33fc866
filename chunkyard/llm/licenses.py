"""License detection with a positional index of rare words, using only built-in Spark functions.

The index has a posting ``(template, position, weight)`` for every word of every template, weighted
by the word's inverse document frequency (IDF) in the corpus. Only a template's rarest words are
looked up (prefix filtering): just enough that a text with none of them cannot reach the required
coverage. Each hit yields a candidate start position, which is verified by comparing the postings
with the document's words by relative position and checking the key phrases. Only the word counts
require a shuffle.

A word is a run of ASCII alphanumeric or non-ASCII characters. Matching is case-insensitive.

Edge cases: null text has no words and no matches. Rows are scanned independently, so null ids and
duplicate rows pass through. Overlapping matches are all reported. Texts are never truncated, and
empty input produces empty output.
"""

import json
import math
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    contains,
    explode,
    flatten,
    forall,
    from_json,
    get,
    inline,
    lit,
    lower,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from chunkyard.functions.constants import array_literal
from chunkyard.llm.corpus import let, sanitize_text, extract_words
from chunkyard.llm.license_notices import (
    FAMILY_NAME_TEMPLATES,
    NOTICE_TEMPLATES,
    LicenseTemplate,
)

# Number of words a key phrase may extend before or after the template's matched span.
WORD_POSITION_TOLERANCE = 3

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_INDEX_ENTRY_SCHEMA = """struct<label: string, needed: int, total: int, key_phrases: array<string>,
    postings: array<struct<word: string, position: int, weight: int>>>"""


@dataclass(frozen=True)
class LicenseIndex:
    """Index of license ``templates`` with per-word ``weights`` (IDF scaled by 1000)."""

    templates: tuple[LicenseTemplate, ...]
    weights: dict[str, int]

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        templates: Sequence[LicenseTemplate] = FAMILY_NAME_TEMPLATES + NOTICE_TEMPLATES,
    ) -> "LicenseIndex":
        """Build the index from each template word's document frequency across all of ``docs``."""
        vocabulary = sorted(
            {word for template in templates for word in _tokenize(template.wording)}
        )
        matched_words = array_distinct(
            F.filter(_words(), lambda word: word.isin(vocabulary))
        )
        # Append an empty-string sentinel to every document to get the total document count.
        exploded = docs.select(explode(array_append(matched_words, "")).alias("word"))
        doc_freqs = defaultdict(int, exploded.groupBy("word").count().collect())
        idfs = {
            word: 1 + math.log((1 + doc_freqs[""]) / (1 + doc_freqs[word]))
            for word in vocabulary
        }
        return cls(
            tuple(templates), {word: round(1000 * idf) for word, idf in idfs.items()}
        )

    def rare_postings(self) -> dict[str, list[dict]]:
        """Map each rare lookup word to its postings (``template`` index and ``position``)."""
        postings_by_word = defaultdict(list)
        for template_id, entry in enumerate(map(self._entry, self.templates)):
            remaining_weight = entry["total"]
            for posting in sorted(
                entry["postings"], key=lambda posting: -posting["weight"]
            ):
                if remaining_weight >= entry["needed"]:
                    location = {
                        "template": template_id,
                        "position": posting["position"],
                    }
                    postings_by_word[posting["word"]].append(location)
                    remaining_weight -= posting["weight"]
        return postings_by_word

    def matches(self, words: Column) -> Column:
        """Return ``start``, ``template``, ``label`` and ``coverage`` for each match in ``words``."""
        postings_by_word = self.rare_postings()
        postings = from_json(
            lit(json.dumps(postings_by_word)),
            "map<string, array<struct<template: int, position: int>>>",
        )
        entries = array_literal(
            [self._entry(template) for template in self.templates], _INDEX_ENTRY_SCHEMA
        )

        def get_candidates(position: Column) -> Column:
            return transform(
                postings[words[position]],
                lambda hit: struct(
                    (position - hit["position"]).alias("start"),
                    hit["template"].alias("template"),
                ),
            )

        hit_positions = transform(
            words, lambda word, i: when(word.isin(list(postings_by_word)), i)
        )
        candidates = flatten(transform(array_compact(hit_positions), get_candidates))
        distinct_candidates = let(sort_array(candidates), _deduplicate_sorted)
        verified = transform(
            distinct_candidates,
            lambda c: _verify_match(words, c, entries[c["template"]]),
        )
        return array_compact(verified)

    def _entry(self, template: LicenseTemplate) -> dict:
        postings = [
            {"word": word, "position": position, "weight": self.weights[word]}
            for position, word in enumerate(_tokenize(template.wording))
        ]
        total_weight = sum(posting["weight"] for posting in postings)
        return {
            "label": template.label,
            "needed": math.ceil(template.min_coverage * total_weight),
            "total": total_weight,
            "key_phrases": [
                f" {' '.join(_tokenize(phrase))} " for phrase in template.key_phrases
            ],
            "postings": postings,
        }


def scan_licenses(docs: DataFrame, index: LicenseIndex) -> DataFrame:
    """Return ``doc_id``, ``n_words``, license ``matches``, sorted ``labels`` and ``score`` per row.

    Each match has a zero-based ``start`` word offset, its ``template`` index and ``label``, and the
    fraction of the template's weight it covers. The score is the highest coverage, or 0 if no match.
    """
    tokenized = docs.select("doc_id", _words().alias("words"))
    word_count = size("words").cast("long").alias("n_words")
    result = struct(word_count, index.matches(col("words")).alias("matches"))
    # Emit the matches through a generator so Spark evaluates them once, not once per reference.
    scanned = tokenized.select("doc_id", inline(array(result)))
    return scanned.withColumns(
        {
            "labels": sort_array(array_distinct("matches.label")),
            "score": coalesce(array_max("matches.coverage"), lit(0.0)),
        }
    )


def _words() -> Column:
    return extract_words(lower(sanitize_text()), _WORD_PATTERN)


def _tokenize(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.lower())


def _deduplicate_sorted(ordered: Column) -> Column:
    """Deduplicate a sorted array. Unlike ``array_distinct``, this takes linear time on structs."""
    return F.filter(ordered, lambda x, i: ~x.eqNullSafe(get(ordered, i - 1)))


def _verify_match(words: Column, candidate: Column, entry: Column) -> Column:
    """Return the match if the candidate passes the coverage and key phrase checks, else null."""
    start = candidate["start"]

    def add_matched_weight(acc: Column, posting: Column) -> Column:
        is_match = get(words, start + posting["position"]) == posting["word"]
        return acc + when(is_match, posting["weight"]).otherwise(0)

    matched_weight = aggregate(entry["postings"], lit(0), add_matched_weight)
    positions = sequence(
        start - WORD_POSITION_TOLERANCE,
        start + size(entry["postings"]) + WORD_POSITION_TOLERANCE - 1,
    )
    context = array_join(transform(positions, lambda i: get(words, i)), " ")
    context = concat(lit(" "), context, lit(" "))
    has_phrases = forall(entry["key_phrases"], lambda phrase: contains(context, phrase))
    match = candidate.withField("label", entry["label"]).withField(
        "coverage", matched_weight / entry["total"]
    )
    return when((matched_weight >= entry["needed"]) & has_phrases, match)
