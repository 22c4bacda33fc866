"""Five-stage pipeline that turns raw documents into packed training sequences.

The stages are toxicity filtering, quality filtering, near-duplicate removal, substring
deduplication, and tokenization with sequence packing. Each stage takes ``(spark, docs, sf_dir)``,
where ``sf_dir`` is the directory containing ``documents`` and ``labels``.

Edge cases: the quality stage drops null and empty texts, and the near-duplicate stage also
deduplicates identical rows. Other nulls and extra columns of any name pass through the first four
stages. Texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from chunkyard.llm import quality, toxicity
from chunkyard.llm.corpus import stored
from chunkyard.llm.near_duplicates import drop_near_duplicates
from chunkyard.llm.packing import pack_documents
from chunkyard.llm.queries import END_OF_DOCUMENT, PACKING_VOCABULARY, is_held_out
from chunkyard.llm.repeats import remove_repeats
from chunkyard.llm.tokens import vocabulary_path
from chunkyard.queries.lake import table
from chunkyard.scratch import new_scratch_path, scratch_folder


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model fitted to the training labels."""
    train_labels_df = table(spark, sf_dir, "labels").filter(~is_held_out())
    return toxicity.drop_toxic(docs, toxicity.fit_from_documents(docs, train_labels_df))


def without_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or a rule learned from their labels."""
    return quality.drop_low_quality(
        docs, quality.fit_rules(docs, table(spark, sf_dir, "labels"))
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen passages and recompute ``n_chars``, keeping documents left empty."""
    return remove_repeats(docs).withColumn("n_chars", length("text").cast("long"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents and return their segments with token IDs, checksums and positions."""
    segments_df = pack_documents(
        docs, vocabulary_path(PACKING_VOCABULARY), END_OF_DOCUMENT
    )
    return segments_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", without_toxic),
    ("quality_rules", without_poor),
    ("near_duplicates", without_near_duplicates),
    ("substring_dedup", without_repeats),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with scratch_folder(spark) as scratch_dir:
        for _, stage in filter_stages:
            docs = stored(stage(spark, docs, sf_dir), scratch_dir)
        return stored(
            final_stage(spark, docs, sf_dir), new_scratch_path(spark, "packed-corpus")
        )
