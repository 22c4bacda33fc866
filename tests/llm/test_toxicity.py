"""Test CRF marginals against brute-force enumeration, and toxicity accuracy on held-out data.

The offensive words here are made up for the tests.
"""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from chunkyard.llm import crf, queries, toxicity
from chunkyard.queries.lake import table
from tests.llm.corpora import (
    make_corpus,
    collect_ids_and_texts,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_same_rows, create_df

SLURS = ["grobnak", "vüxling", "snarfle"]
LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    def make_text(index):
        insults = (SLURS[index % 3], SLURS[index % 2]) if index % 5 == 0 else ("", "")
        return f"{generate_text(index, 40, 300)} {insults[0]} {generate_text(-index, 40, 300)} {insults[1]}."

    docs = make_corpus(
        spark,
        [(100 + index, make_text(index)) for index in range(300)]
        + make_edge_case_documents()[:5],
    )
    labels = [(100 + index, int(index % 5 == 0)) for index in range(300)]
    labels += [(100, 0), (101, None), (None, 1), (1, 1), (2, 0), (9999, 1)]
    return toxicity.fit_from_documents(docs, create_df(spark, labels, LABEL_SCHEMA))


@pytest.mark.parametrize("coupling", [-2.0, 0.0, 5.0])
def test_marginals_match_brute_force_enumeration(coupling):
    scores = np.random.default_rng(0).normal(-2, 3, 10)
    bounds = np.array([0, 0, 1, 4, 4, 10])
    tags = np.array(list(product([0, 1], repeat=10)))
    pairs = tags * np.roll(tags, 1, axis=1) * ~np.isin(np.arange(10), bounds)
    weights = np.exp(tags @ scores + coupling * pairs.sum(axis=1))
    marginals = crf.forward_backward(scores, coupling, bounds)
    assert marginals.tagged == pytest.approx(weights @ tags / weights.sum())
    assert marginals.with_previous == pytest.approx(weights @ pairs / weights.sum())


def test_ambiguous_word_is_tagged_only_next_to_toxic_word():
    tokens = crf.Tokenizer()(pa.array(["a grobnak face here", "a kind face here"] * 50))
    tags = np.tile([False, True, True, False] + [False] * 4, 50)
    weights = crf.train(crf.extract_features(tokens), tags, tokens.bounds, epochs=200)
    probabilities = (
        crf.LinearChainCrf(np.arange(len(weights)), weights).marginals(tokens).tagged
    )
    assert ((probabilities > 0.5) == tags).all()


def test_per_class_accuracy_on_held_out_documents(spark, sample_lake):
    scored_df = queries.toxicity_scores(spark, sample_lake)
    rows = (
        scored_df.join(table(spark, sample_lake, "labels"), "doc_id")
        .filter("held_out")
        .collect()
    )
    for label, min_accuracy in (0, 0.97), (1, 0.8):
        assert (
            np.mean([row.predicted == label for row in rows if row.toxic == label])
            >= min_accuracy
        )


def test_toxic_spans_use_code_point_offsets(spark, model):
    text = "😀 w1x “GROBNAK” w2x — snarfle, Vüxling! w3x"
    docs = make_corpus(spark, [(0, "é😀"), (1, text)]).coalesce(1)
    rows = toxicity.score_documents(docs, model).collect()
    assert [text[start:end] for start, end in rows[1].spans] == [
        "GROBNAK",
        "snarfle, Vüxling",
    ]
    assert rows[1].score > 0.9 and rows[0].spans == []


def test_fit_treats_only_annotated_spans_as_toxic(spark):
    def make_example(seed):
        prefix = f"😀 {generate_text(seed, 3, 20)} face w1x "
        toxic_span = {"start": len(prefix) + 1, "end": len(prefix) + len("grobnak f")}
        return f"{prefix}grobnak face w2x", [toxic_span, None, {"start": 3, "end": 3}]

    rows = [make_example(seed) for seed in range(100)]
    rows += [(f"{generate_text(seed, 4, 20)} face", None) for seed in range(100)]
    rows += [(None, [{"start": -5, "end": 99}]), ("w1x", [{"start": None, "end": 2}])]
    examples = create_df(
        spark, rows, "text string, spans array<struct<end: int, start: int>>"
    )
    text = "w3x face w1x grobnak face w2x"
    scored_df = toxicity.score_documents(
        make_corpus(spark, [(1, text)]), toxicity.fit(examples, 200)
    )
    assert [text[start:end] for start, end in scored_df.first().spans] == [
        "grobnak face"
    ]


def test_drops_toxic_rows_and_keeps_non_toxic_edge_cases(spark, model):
    toxic_rows = [
        (50, "grobnak snarfle"),
        (None, f"{generate_text(1, 50_000)} grobnak w1x vüxling snarfle"),
    ]
    filtered_df = toxicity.drop_toxic(
        make_corpus(spark, make_edge_case_documents() + toxic_rows), model
    )
    assert_same_rows(collect_ids_and_texts(filtered_df), make_edge_case_documents())
    empty_doc_rows = toxicity.score_documents(
        make_corpus(spark, make_edge_case_documents()[:3]), model
    ).collect()
    assert [row.score for row in empty_doc_rows] == [0.0] * 3


def test_save_and_load_preserves_predictions(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    loaded = toxicity.ToxicityModel.load(spark, str(tmp_path / "model"))
    predictions = (
        make_corpus(spark, [(1, "snarfle")])
        .select(model.verdict(), loaded.verdict())
        .first()
    )
    assert predictions[0] == predictions[1] and predictions[0].spans


def test_model_fit_on_empty_data_scores_zero(spark):
    empty_model = toxicity.fit_from_documents(
        make_corpus(spark, []), create_df(spark, [], LABEL_SCHEMA)
    )
    assert (
        toxicity.score_documents(make_corpus(spark, [(1, "grobnak")]), empty_model)
        .first()
        .score
        == 0
    )
    assert toxicity.drop_toxic(make_corpus(spark, []), empty_model).isEmpty()
