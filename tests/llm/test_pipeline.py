"""Test the pipeline end to end on a synthetic corpus that exercises all five stages."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpora import make_corpus, make_edge_case_documents, generate_text
from tests.llm.test_packing import reference_token_ids
from tests.support import assert_same_rows, create_df


def write_tables(spark, lake_dir, rows, labels) -> str:
    docs = make_corpus(spark, rows).withColumn("n_chars", lit(None).cast("long"))
    docs.coalesce(2).write.parquet(str(lake_dir / "documents.parquet"))
    labels_df = create_df(spark, labels, "doc_id long, quality int, toxic int")
    labels_df.write.parquet(str(lake_dir / "labels.parquet"))
    return str(lake_dir)


@pytest.fixture
def stage_inputs(monkeypatch):
    """Capture the input schema and rows of each pipeline stage."""
    inputs = []

    def spy_on(stage):
        def record_and_apply(spark, docs, folder):
            inputs.append((docs.dtypes, docs.collect()))
            return stage(spark, docs, folder)

        return record_and_apply

    stages = [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    return inputs


def test_each_stage_processes_previous_stage_output(spark, tmp_path, stage_inputs):
    clean = [(n, generate_text(n, 150, 300)) for n in range(100, 180)]
    # "grobnak" and "snarfle" are made-up insults.
    toxic = [
        (n, f"grobnak {generate_text(n, 150, 300)} snarfle") for n in range(200, 215)
    ]
    low_quality = [
        (n, generate_text(n, 150, 300).replace(" ", "$$$ ")) for n in range(300, 315)
    ]
    near_duplicate = (400, clean[0][1] + " end")
    overlapping = (401, f"{generate_text(401, 60)}\n{generate_text(101, 55, 300)}")
    labels = [
        (key, int(key < 300), int(200 <= key < 300))
        for key, _ in clean + toxic + low_quality
    ]
    rows = (
        make_edge_case_documents()
        + clean
        + toxic
        + low_quality
        + [near_duplicate, overlapping]
    )
    pieces = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, rows, labels)
    ).collect()

    assert all(schema == stage_inputs[0][0] for schema, _ in stage_inputs)
    assert np.diff([len(records) for _, records in stage_inputs]).tolist() == [
        -15,
        -15 - 5,
        -2,
        0,
    ]
    expected = {
        row for row in make_edge_case_documents() if row[0] not in (1, 2, 3, 4, 7)
    }
    expected |= {*clean, (401, f"{generate_text(401, 60)}\n")}
    last_stage_input = stage_inputs[-1][1]
    assert_same_rows([row[:2] for row in last_stage_input], expected)
    assert all(row.n_chars == len(row.text) for row in last_stage_input)
    trimmed = next(piece for piece in pieces if piece.doc_id == 401)
    assert np.frombuffer(trimmed.ids, "<u4").tolist() == [
        *reference_token_ids(generate_text(401, 60)),
        2,
    ]
    assert {piece.doc_id for piece in pieces} == {key for key, _ in expected}


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).isEmpty()
