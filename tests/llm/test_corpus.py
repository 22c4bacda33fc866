"""Test bounded sampling of classifier training data."""

from chunkyard.llm.corpus import sample_labelled_docs
from tests.llm.corpora import make_corpus
from tests.support import assert_same_rows, create_df

LABEL_SCHEMA = "doc_id long, label boolean"


def test_sample_is_deduplicated_by_doc_id(spark):
    docs = make_corpus(spark, [(1, f"text {i}") for i in range(500)] + [(2, None)])
    labels = create_df(
        spark,
        [(1, True), (1, False), (2, False), (3, True), (None, True)],
        LABEL_SCHEMA,
    )
    sample = sample_labelled_docs(docs, labels, max_rows=2).collect()
    assert sorted((row.label, row.text[:4]) for row in sample) == [
        (False, ""),
        (True, "text"),
    ]
    assert_same_rows(
        sample_labelled_docs(docs.repartition(3), labels, max_rows=2), sample
    )


def test_balanced_sample_keeps_minority_class(spark):
    docs = make_corpus(spark, [(doc_id, f"text {doc_id}") for doc_id in range(300)])
    labels = create_df(
        spark, [(doc_id, doc_id < 4) for doc_id in range(300)], LABEL_SCHEMA
    )
    sample = sample_labelled_docs(docs, labels, max_rows=20, balanced=True)
    assert_same_rows(sample.groupBy("label").count(), [(True, 4), (False, 10)])
