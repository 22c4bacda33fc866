"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The CRF (:mod:`chunkyard.llm.crf`) is trained on texts labelled with toxic tokens or span offsets.
When only document-level labels are available, :func:`label_tokens` infers token labels from them.
Each shard of the examples is fitted in a separate task, and the weights are then averaged.

Edge cases: null text is treated as empty, has no spans and scores 0. Null labels are ignored, and a
model trained without toxic tokens scores everything 0. Scores depend only on the text, so null ids
and duplicate rows pass through. Each text is one sequence regardless of length, and empty input
produces empty output.
"""

import math
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    collect_set,
    concat,
    count_if,
    desc,
    explode,
    left,
    lit,
    lower,
    nvl,
    pmod,
    row_number,
    size,
    struct,
    transform,
    xxhash64,
)

from chunkyard.llm import crf
from chunkyard.llm.arrays import (
    WordSpans,
    chained,
    list_array,
    counts_to_offsets,
    concat_ranges,
    iter_slices,
    split_words,
)
from chunkyard.llm.corpus import (
    sample_labelled_docs,
    make_sliced_udf,
    stored,
    text_bytes,
    sanitize_text,
    extract_words,
)
from chunkyard.scratch import scratch_folder
from chunkyard.session import get_core_count

MAX_EXAMPLES = 10_000
SHARD_BYTES = 6 << 20
EPOCHS = 8

# Cue strength is toxic count / (toxic count + weighted clean count + CUE_SMOOTHING). Clean counts
# are weighted as if the clean documents totalled CLEAN_WEIGHT times the length of the toxic ones.
CLEAN_WEIGHT = 8
CUE_SMOOTHING = 3
MIN_CUE_STRENGTH = 0.5
VOTES_PER_DOCUMENT = 2

_TOKEN_PATTERN = r"[\p{L}\p{N}]+"
_SPANS_SCHEMA = "array<struct<start: long, end: long>>"
_PREDICTION_SCHEMA = f"struct<score: double, evidence: double, spans: {_SPANS_SCHEMA}>"
_LABEL_TYPES = {"toxic_tokens": "array<string>", "spans": _SPANS_SCHEMA}

# Under the prior, one high-confidence toxic token makes a document borderline; two make it toxic.
_PRIOR_CALIBRATION = (-1.0, 3.0)
_NEVER_TOXIC_CALIBRATION = (-1e3, 0.0)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted CRF and the logistic calibration that maps its marginals to a document score."""

    chain: crf.LinearChainCrf
    calibration: tuple[float, float] = _PRIOR_CALIBRATION
    tokenizer: crf.Tokenizer = field(default_factory=crf.Tokenizer)

    def verdict(self, text: Column | str = "text") -> Column:
        """Predict a text's toxicity ``score`` from 0 to 1, its ``evidence`` and toxic ``spans``.

        The evidence is the sum of squared marginals. It approximates the number of high-confidence
        toxic tokens, and low-probability tokens add little even in a long text. A span covers
        tokens with probability at least 0.5, from code point ``start`` to ``end`` (exclusive).
        """
        return make_sliced_udf(self._verdicts, _PREDICTION_SCHEMA)(sanitize_text(text))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a new Parquet dataset."""
        columns = [[self.chain.slots], [self.chain.weights], [self.calibration]]
        table = pa.table(columns, ["slots", "weights", "calibration"])
        spark.createDataFrame(table).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a model written by :meth:`save`."""
        slots, weights, calibration = spark.read.parquet(path).first()
        crf_model = crf.LinearChainCrf(
            np.array(slots, np.int32), np.array(weights, np.float32)
        )
        return cls(crf_model, tuple(calibration))

    def _verdicts(self, texts: pa.Array) -> pa.Array:
        tokens = self.tokenizer(texts)
        probs = self.chain.marginals(tokens).tagged
        counts = np.diff(tokens.bounds)
        rows = np.repeat(np.arange(len(texts)), counts)
        evidence = np.bincount(rows, probs**2, len(texts)).astype(np.float64)
        scores = _sigmoid(_calibration_inputs(evidence) @ self.calibration) * (
            counts > 0
        )

        runs = split_words(probs, tokens.bounds, probs >= 0.5)
        offsets = counts_to_offsets(pc.utf8_length(texts).to_numpy())[rows[runs.starts]]
        endpoints = [
            tokens.starts[runs.starts] - offsets,
            tokens.ends[runs.ends - 1] - offsets,
        ]
        spans = list_array(
            pa.StructArray.from_arrays(endpoints, ["start", "end"]), runs.bounds
        )
        return pa.StructArray.from_arrays(
            [scores, evidence, spans], ["score", "evidence", "spans"]
        )


def fit_from_documents(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Fit a model from document-level ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    At most ``max_examples`` labelled documents are used, with up to half from each class.
    """
    doc_labels = labels.select("doc_id", (col("toxic") == 1).alias("label"))
    sample = sample_labelled_docs(docs, doc_labels, max_examples, balanced=True)
    with scratch_folder(docs.sparkSession) as scratch_dir:
        return fit(
            label_tokens(
                _materialize_sample(sample.distinct(), scratch_dir), scratch_dir
            )
        )


def label_tokens(examples: DataFrame, scratch_dir: str) -> DataFrame:
    """Return ``text`` and inferred ``toxic_tokens`` for a bounded sample with a boolean ``label``.

    A cue is a token or its stem. Each toxic text votes for its strongest cues, so harmless words
    shared only by duplicates of a toxic text get no votes. Tokens with a selected cue are toxic.
    """
    tokens = array_distinct(extract_words(lower("text"), _TOKEN_PATTERN))
    examples = examples.withColumn("example", xxhash64("text", "label"))
    occurrences = examples.select("example", "label", explode(tokens).alias("token"))
    counts = occurrences.groupBy("token").agg(
        count_if("label").alias("toxic"), count_if(~col("label")).alias("clean")
    )
    counts = _materialize_sample(counts, scratch_dir)
    toxic_total, clean_total = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    clean_weight = CLEAN_WEIGHT * (toxic_total or 0) / (clean_total or 1)

    stems = [
        concat(left("token", lit(length)), lit("-")) for length in crf.STEM_LENGTHS
    ]
    cues = counts.withColumn("cue", explode(array_distinct(array("token", *stems))))
    strength = F.sum("toxic") / (
        F.sum("toxic") + clean_weight * F.sum("clean") + CUE_SMOOTHING
    )
    strong_cues = cues.groupBy("cue").agg(strength.alias("strength"))
    strong_cues = strong_cues.filter(col("strength") >= MIN_CUE_STRENGTH)
    candidates = _materialize_sample(
        cues.join(strong_cues, "cue").select("token", "cue", "strength"), scratch_dir
    )

    matches = _materialize_sample(
        occurrences.filter("label").join(candidates, "token"), scratch_dir
    )
    best_cues = matches.groupBy("example", "token").agg(
        F.max(struct("strength", "cue")).alias("best")
    )
    rank = row_number().over(
        Window.partitionBy("example").orderBy(desc("best"), "token")
    )
    votes = best_cues.withColumn("place", rank).filter(
        col("place") <= VOTES_PER_DOCUMENT
    )
    toxic_tokens = matches.join(votes.select("best.cue").distinct(), "cue").groupBy(
        "example"
    )
    toxic_tokens = toxic_tokens.agg(collect_set("token").alias("toxic_tokens"))
    labelled = examples.join(toxic_tokens, "example", "left")
    return labelled.filter("NOT label OR toxic_tokens IS NOT NULL").select(
        "text", "toxic_tokens"
    )


def fit(examples: DataFrame, epochs: int = EPOCHS) -> ToxicityModel:
    """Fit a model on a bounded sample with ``text`` and its ``toxic_tokens``, ``spans`` or both.

    A token listed in ``toxic_tokens`` is labelled toxic everywhere in its text. ``spans`` use the
    offset format of :meth:`ToxicityModel.verdict` and label only the tokens they overlap; null and
    empty spans are ignored.
    """

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("order").combine_chunks().to_batches()[0]
        tokenizer = crf.Tokenizer()
        features, tags, counts = [], [], []
        for part in iter_slices(shard["text"]):
            tokens = tokenizer(shard["text"][part])
            toxic_tokens = tokenizer(shard["toxic"][part])
            features.append(crf.extract_features(tokens))
            tags.append(
                np.isin(
                    _hash_tokens_by_text(tokens), _hash_tokens_by_text(toxic_tokens)
                )
                | _overlaps_spans(tokens, shard[part])
            )
            counts.append(np.diff(tokens.bounds))
        bounds = counts_to_offsets(np.hstack(counts))
        weights = crf.train(np.hstack(features), np.hstack(tags), bounds, epochs)
        nonzero_slots = np.flatnonzero(weights)
        return pa.table(
            {"slot": nonzero_slots.astype(np.int32), "weight": weights[nonzero_slots]}
        )

    is_toxic = (col("toxic") != "") | (size("spans") > 0)
    with scratch_folder(examples.sparkSession) as scratch_dir:
        examples = _materialize_sample(_normalize_labels(examples), scratch_dir)
        if examples.filter(is_toxic).isEmpty():
            never_toxic_crf = crf.LinearChainCrf(
                np.array([crf.BIAS]), np.array([-60.0])
            )
            return ToxicityModel(never_toxic_crf, _NEVER_TOXIC_CALIBRATION)
        n_shards = max(1, math.ceil(text_bytes(examples) / SHARD_BYTES))
        sharded = examples.withColumn("order", xxhash64("text"))
        sharded = sharded.withColumn("shard", pmod("order", lit(n_shards))).groupBy(
            "shard"
        )
        shard_weights = sharded.applyInArrow(
            fit_shard, "slot int, weight float"
        ).groupBy("slot")
        mean = shard_weights.agg((F.sum("weight") / n_shards).cast("float")).toArrow()
        model = ToxicityModel(
            crf.LinearChainCrf(*(column.to_numpy() for column in mean.columns))
        )
        scored = sorted(
            examples.select(model.verdict()["evidence"], is_toxic).collect()
        )
    return replace(model, calibration=_calibrate(*np.array(scored).T))


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and the fields of :meth:`ToxicityModel.verdict` for each row."""
    return docs.select("doc_id", model.verdict().alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, max_score: float = 0.5
) -> DataFrame:
    """Filter ``docs`` to rows that score below ``max_score``, preserving all columns."""
    return docs.filter(model.verdict()["score"] < max_score)


def _materialize_sample(df: DataFrame, scratch_dir: str) -> DataFrame:
    """Materialize a sample-sized DataFrame as one file per core, not one per shuffle partition."""
    return stored(df.coalesce(get_core_count(df.sparkSession)), scratch_dir)


def _normalize_labels(examples: DataFrame) -> DataFrame:
    """Return non-null ``text``, ``toxic`` (space-separated tokens) and ``spans`` columns."""
    missing = {
        name: dtype
        for name, dtype in _LABEL_TYPES.items()
        if name not in examples.columns
    }
    examples = examples.withColumns(
        {name: lit(None).cast(dtype) for name, dtype in missing.items()}
    )
    spans = F.filter("spans", lambda span: span["start"] < span["end"])
    spans = transform(spans, lambda span: struct(span["start"], span["end"])).cast(
        _SPANS_SCHEMA
    )
    toxic = sanitize_text(array_join("toxic_tokens", " ")).alias("toxic")
    return examples.select(
        sanitize_text().alias("text"), toxic, nvl(spans, array()).alias("spans")
    )


def _overlaps_spans(tokens: WordSpans, examples: pa.RecordBatch) -> np.ndarray:
    """Return a boolean mask of the tokens that overlap a labelled span in their text."""
    offsets = counts_to_offsets(pc.utf8_length(examples["text"]).to_numpy())
    spans = examples["spans"]
    rows = np.repeat(np.arange(len(spans)), spans.value_lengths().to_numpy())
    starts, ends = (
        offsets[rows] + np.clip(positions.to_numpy(), 0, np.diff(offsets)[rows])
        for positions in spans.flatten().flatten()
    )
    first_token = np.searchsorted(tokens.ends, starts, "right")
    overlaps = np.zeros(len(tokens.starts), bool)
    overlaps[
        concat_ranges(first_token, np.searchsorted(tokens.starts, ends) - first_token)
    ] = True
    return overlaps


def _hash_tokens_by_text(tokens: WordSpans) -> np.ndarray:
    """Hash each token together with the row index of its text."""
    rows = np.repeat(
        np.arange(len(tokens.bounds) - 1, dtype=np.uint64), np.diff(tokens.bounds)
    )
    return chained(rows, tokens.hashes())


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _calibration_inputs(evidence: np.ndarray) -> np.ndarray:
    """Build the calibration features: an intercept and the log evidence.

    Text length is excluded so that clean text around a toxic passage cannot dilute the score.
    """
    return np.stack([np.ones(len(evidence)), np.log(evidence + 1e-9)], axis=1)


def _calibrate(evidence: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression by damped Newton steps, regularized towards the prior."""
    features = _calibration_inputs(evidence)
    weights = np.array(_PRIOR_CALIBRATION)
    for _ in range(60):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (labels - probs) - (weights - _PRIOR_CALIBRATION)
        step = np.linalg.solve(
            features.T * (probs * (1 - probs)) @ features + np.eye(2), gradient
        )
        weights += step / max(1.0, 4 * np.abs(step).max())
    return tuple(weights.tolist())
