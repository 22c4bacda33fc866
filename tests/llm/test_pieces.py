"""Test sampled segmentations against the exact distribution, and decoding with round trips."""

import math
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from chunkyard.llm import queries
from chunkyard.llm.pieces import PieceModel, encode_documents
from chunkyard.llm.tokens import vocabulary_path
from tests.llm.corpora import make_corpus, make_edge_case_documents, generate_text
from tests.support import assert_same_rows, create_df


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(vocabulary_path(queries.PIECE_VOCABULARY))


def enumerate_segmentations(model, text: bytes):
    if not text:
        yield ()
    for piece_id, piece in enumerate(model.spells):
        if piece and text.startswith(piece) and model.log_weights[piece_id] > -100:
            yield from (
                (piece_id, *rest)
                for rest in enumerate_segmentations(model, text[len(piece) :])
            )


def test_segmentations_are_sampled_in_proportion_to_probability(spark):
    model = PieceModel.load(vocabulary_path(queries.PIECE_VOCABULARY), alpha=0.1)
    weights = {
        ids: math.exp(model.log_weights[list(ids)].sum())
        for ids in enumerate_segmentations(model, b" there")
    }
    encoded = encode_documents(
        make_corpus(spark, [(n, "there") for n in range(20_000)]).coalesce(2), model
    )
    counts = Counter(tuple(row.ids) for row in encoded.collect())
    assert counts.keys() <= weights.keys() and len(counts) > 10
    for ids, weight in weights.items():
        assert counts[ids] / 20_000 == pytest.approx(
            weight / sum(weights.values()), abs=0.01
        )


def test_edge_case_texts_round_trip_with_model_and_sentencepiece(spark, model):
    rows = make_edge_case_documents() + [
        (20, "  two  spaces  "),
        (21, "<s> <0x41> </s> ｆ é " + " " * 40),
    ]
    rows += [(22, "日本語" * 300_000)]
    encoded = encode_documents(make_corpus(spark, rows).coalesce(2), model)
    decoded = encoded.withColumn("text", model.decode(col("ids"))).collect()
    assert_same_rows([(row.doc_id, row.text) for row in decoded], rows)
    processor = SentencePieceProcessor(
        model_file=vocabulary_path(queries.PIECE_VOCABULARY)
    )
    assert all(processor.decode(row.ids) == row.text for row in decoded if row.ids)


def test_segmentation_depends_on_key_and_seed_but_not_partitioning(spark, model):
    docs = make_corpus(
        spark, [(n, "reproducible " * 30 + generate_text(n % 2, 30)) for n in range(12)]
    )

    def encode(num_partitions, seed):
        return dict(
            encode_documents(docs.repartition(num_partitions), model, seed).collect()
        )

    baseline = encode(1, 0)
    assert (
        baseline == encode(3, 0)
        and baseline != encode(1, 1)
        and baseline[0] != baseline[2]
    )


def test_segmentation_is_independent_of_lattice_size(spark, model):
    docs = make_corpus(
        spark, [(1, generate_text(1, 3000)), (2, ""), (3, "日本語" * 2000 + " end")]
    ).coalesce(1)
    chunked = encode_documents(docs, replace(model, lattice_bytes=500))
    assert chunked.collect() == encode_documents(docs, model).collect()


def test_decode_skips_control_ids_and_replaces_invalid_bytes(spark, model):
    letter_id = model.spells.index(b" a")
    bad_byte_id = model.spells.index(b"\xff")
    df = create_df(
        spark,
        [([1, letter_id, None, bad_byte_id, 2],), ([],), (None,)],
        "ids array<int>",
    )
    assert [row[0] for row in df.select(model.decode(col("ids"))).collect()] == [
        "a�",
        "",
        None,
    ]


def test_sample_documents_and_empty_table(spark, model, sample_lake):
    round_trips = (
        queries.sampled_pieces(spark, sample_lake).select("round_trip").collect()
    )
    assert set(round_trips) == {(True,)}
    assert encode_documents(make_corpus(spark, []), model).collect() == []
