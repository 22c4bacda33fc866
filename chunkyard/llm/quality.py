"""Quality filtering with fixed base rules and a learned decision list, using Spark built-ins.

Words are delimited by ASCII whitespace. All metrics are computed per row, so there is no shuffle
and no key skew.

Edge cases: a null or empty text has zero counts and fails the base rules. Null labels are ignored;
unless both classes have examples, the decision list is empty and only the base rules apply. Rows
are evaluated independently, so null ids and duplicate rows pass through. A value equal to a
threshold does not exceed it. Texts are never truncated, and empty input produces empty output.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    concat_ws,
    expr,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from chunkyard.llm.corpus import (
    WORD_PATTERN,
    sample_labelled_docs,
    let,
    sanitize_text,
    extract_words,
)
from chunkyard.llm.decision_lists import Rule, first_matching_rule, learn_rules

MAX_EXAMPLES = 10_000
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Features available to the rules, each defined as a (numerator, denominator) pair of counts.
RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_share": ("n_repeat_words", "n_words"),
    "upper_case_share": ("n_upper_words", "n_words"),
    "mean_word_length": ("word_chars", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_WINDOW_WORDS = 3


def text_counts(text: Column) -> Column:
    """Return a struct of the counts referenced by :data:`RATIOS`.

    Only non-blank lines are counted, and a line is a duplicate if it equals an earlier one.
    Repeated words are those covered by a word trigram that occurs more than once in the text.
    """

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_upper_words": regexp_count(text, lit(r"\p{Lu}{2,}")),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        extract_words(text),
        lambda words: let(non_blank_lines, lambda lines: build_counts(words, lines)),
    )


def fit_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> list[Rule]:
    """Learn rules that reject documents marked 0 in ``labels`` (``doc_id``, ``quality`` 0 or 1).

    At most ``max_examples`` labelled documents are used, and only their ratios are collected.
    """
    low_quality_labels = labels.select("doc_id", (col("quality") == 0).alias("label"))
    sample = sample_labelled_docs(docs, low_quality_labels, max_examples)
    metrics = _compute_metrics(sample, "label", xxhash64("text").alias("order"))
    examples = sorted(metrics.select("order", "label", *RATIOS).distinct().collect())
    return learn_rules([example.asDict() for example in examples], list(RATIOS))


def evaluate_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``doc_id``, counts, ratios, ``base_failed``, the rejecting ``rule`` and ``kept``."""
    return _apply_rules(_compute_metrics(docs, "doc_id"), rules)


def drop_low_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows of ``docs`` that pass the base and learned rules, preserving all columns."""
    return (
        _apply_rules(_compute_metrics(docs, struct("*").alias("row")), rules)
        .filter("kept")
        .select("row.*")
    )


def _compute_metrics(docs: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    # Emit the counts from a generator so they are computed once, even if a later filter uses them.
    counts = docs.select(
        *passthrough_cols, inline(array(let(sanitize_text(), text_counts)))
    )
    return counts.withColumns(
        {
            name: col(numerator) / greatest(denominator, lit(1))
            for name, (numerator, denominator) in RATIOS.items()
        }
    )


def _apply_rules(metrics: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    num_words = col("n_words")
    base_failed = (num_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * num_words
    )
    evaluated = metrics.withColumns(
        {"base_failed": base_failed, "rule": first_matching_rule(rules)}
    )
    return evaluated.withColumn("kept", expr("NOT base_failed AND rule IS NULL"))


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams, comparing the text only where short hashes match."""

    def ngram_at(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_WINDOW_WORDS)]

    def resolve_ngram(packed_hash: Column) -> Column:
        start = packed_hash.bitwiseAND(0x7FFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *ngram_at(start)).alias("words"), start.alias("start")
        )

    starts = sequence(lit(0), size(words) - _WINDOW_WORDS)
    packed_hashes = transform(
        starts, lambda pos: shiftleft(xxhash64(*ngram_at(pos)), 32) + pos
    )
    candidates = _filter_duplicate_keys(packed_hashes, lambda x: shiftright(x, 32))
    repeated = _filter_duplicate_keys(
        transform(candidates, resolve_ngram), lambda x: x["words"]
    )
    positions = transform(
        repeated["start"], lambda pos: sequence(pos, pos + _WINDOW_WORDS - 1)
    )
    count = size(array_distinct(flatten(positions)))
    return when(size(words) > _WINDOW_WORDS, count).otherwise(0)


def _filter_duplicate_keys(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the values whose key occurs more than once; values must sort primarily by key."""

    def keep_adjacent_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda x, i: (key(x) == key(get(sorted_values, i - 1)))
            | (key(x) == key(get(sorted_values, i + 1))),
        )

    return let(sort_array(values), keep_adjacent_duplicates)
