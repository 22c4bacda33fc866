"""Test quality metrics against SQL and known values, and learned rules on held-out data."""

import random

from pyspark.sql.functions import expr

from chunkyard.llm import quality, queries
from chunkyard.llm.decision_lists import Threshold, first_matching_rule, learn_rules
from chunkyard.queries.lake import table
from tests.llm.corpora import (
    make_corpus,
    collect_ids_and_texts,
    make_edge_case_documents,
    generate_text,
    words,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    get_physical_plan,
)


def make_labeled_examples(seed, count, noise):
    rng = random.Random(seed)
    points = [[rng.random() for _ in range(3)] for _ in range(count)]
    return [
        dict(
            x=x,
            y=y,
            z=z,
            label=(x > 0.9 or (y <= 0.3 and z > 0.6)) != (rng.random() < noise),
        )
        for x, y, z in points
    ]


def test_base_rules_match_sql_without_python_udf_or_shuffle(spark, sample_lake):
    result = queries.quality_rules(spark, sample_lake)
    assert_matches_sql(
        result.drop("kept", "rule"), sample_lake, queries.QUALITY_BASE_RULES_SQL
    )
    assert not any(
        node in get_physical_plan(result) for node in ("Python", "Arrow", "Exchange")
    )


def test_quality_counts_match_known_values(spark):
    cases = {
        None: (0, 0, 0, 0, 0),
        "a a a": (3, 3, 0, 0, 0),
        "a a a a b": (5, 5, 0, 0, 4),
        "é😀 <b>\n \n \né😀 <b>\né😀 <b> \n$": (7, 16, 7, 1, 6),
        "x y z  q x y z": (7, 8, 0, 0, 0),
    }
    evaluated_df = quality.evaluate_quality(
        make_corpus(spark, list(enumerate(cases))), []
    ).orderBy("doc_id")
    counts_df = evaluated_df.select(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert list(map(tuple, counts_df.collect())) == list(cases.values())


def test_learned_rules_generalize_to_held_out_documents(spark, sample_lake):
    docs = table(spark, sample_lake, "documents")
    labels = table(spark, sample_lake, "labels")
    rules = quality.fit_rules(docs, labels.filter("doc_id % 2 = 0"))
    evaluated_df = quality.evaluate_quality(docs, rules).join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    accuracy = expr("avg(int(kept = (quality = 1)))")
    class_accuracy_df = (
        evaluated_df.filter("NOT base_failed").groupBy("quality").agg(accuracy)
    )
    assert min(dict(class_accuracy_df.collect()).values()) >= 0.95


def test_learn_rules_finds_conjunction_and_prunes_noise():
    rules = learn_rules(make_labeled_examples(1, 1500, noise=0.03), list("xyz"))
    held_out = make_labeled_examples(2, 1000, noise=0)
    misclassified = [
        example
        for example in held_out
        if example["label"]
        != any(all(t.holds(example) for t in rule) for rule in rules)
    ]
    assert len(misclassified) <= 20 and sum(map(len, rules)) <= 7


def test_learn_rules_returns_no_rules_without_signal():
    assert learn_rules([], ["x"]) == []
    assert learn_rules([{"x": n, "label": True} for n in range(9)], ["x"]) == []
    assert (
        learn_rules([{"x": 1.0, "label": n % 2 == 0} for n in range(40)], ["x"]) == []
    )


def test_reports_first_matching_rule(spark):
    rules = [
        (Threshold("x", True, 5), Threshold("x", False, 7)),
        (Threshold("x", True, 2),),
    ]
    result = create_df(spark, [(2,), (5,), (7,)], "x int").select(
        "x", first_matching_rule(rules)
    )
    assert dict(result.collect()) == {2: None, 5: "x > 2", 7: "x > 5 AND x <= 7"}


def test_drop_low_quality_handles_edge_cases_and_base_rule_boundaries(spark):
    half_repeated = (
        f"{generate_text(1, 15)} {generate_text(2, 30)} {generate_text(1, 15)}"
    )
    passing_rows = [
        row for row in make_edge_case_documents() if len(words(row[1])) >= 50
    ]
    passing_rows += [(20, generate_text(3, 50)), (21, half_repeated)]
    failing_rows = [
        (22, generate_text(3, 49)),
        (23, half_repeated.replace(words(half_repeated)[20], "")),
        (24, generate_text(4, 60) + " #" * 40),
    ]
    failing_rows += [
        row for row in make_edge_case_documents() if row not in passing_rows
    ]
    rules = [(Threshold("symbols_per_word", True, 0.2),)]
    assert_same_rows(
        collect_ids_and_texts(
            quality.drop_low_quality(
                make_corpus(spark, passing_rows + failing_rows), rules
            )
        ),
        passing_rows,
    )


def test_empty_table(spark):
    labels = create_df(spark, [(1, None), (None, 0)], "doc_id long, quality int")
    assert quality.fit_rules(make_corpus(spark, []), labels) == []
    assert (
        collect_ids_and_texts(quality.drop_low_quality(make_corpus(spark, []), []))
        == []
    )
