"""Toxicity scoring based on maximal scoring segments.

Each token is assigned its log-odds of coming from a toxic text. A single linear scan then finds all
maximal scoring segments, so a toxic paragraph is not diluted by the text around it. Scores of segments
that occur by chance in clean texts follow an extreme value distribution, which gives a p-value from the
segment score and text length. The surprisals (negative log p-values) of a text's segments are summed,
and logistic calibration maps the sum to a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    col,
    exp,
    expm1,
    lit,
    log,
    log1p,
    size,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from skyetl.llm.columns import TempColumnScope, utf8_bytes
from skyetl.llm.token_odds import FEATURES, ScoringParams, Tokens
from skyetl.llm.words import iter_text_chunks, shingles
from skyetl.runtime import materialize

_PORTION_BYTES = 2 << 20
_SEGMENT = pa.struct({"start": pa.int64(), "end": pa.int64(), "score": pa.float64()})
_SCAN_RESULT_TYPE = pa.struct({"tokens": pa.int64(), "segments": pa.list_(_SEGMENT)})


@dataclass(frozen=True)
class GumbelDistribution:
    """Gumbel null distribution of segment scores in clean texts (Karlin and Altschul, 1990).

    A clean text of n tokens has on average ``rate * n * exp(-decay * (s - floor))`` segments scoring at least s.
    """

    floor: float
    rate: float
    decay: float

    @classmethod
    def fit(cls, clean_scans: DataFrame, floor: float) -> GumbelDistribution:
        """Fit with the peaks-over-threshold method. A pseudocount of 1 handles input with no segments."""
        excess = aggregate(
            "segments", lit(0.0), lambda acc, segment: acc + segment["score"] - floor
        )
        totals = clean_scans.agg(
            F.sum("tokens"),
            F.sum(size("segments")),
            F.sum(excess.cast("decimal(28,9)")),
        )
        num_tokens, num_segments, excess = (
            float(total or 0) + 1 for total in totals.first()
        )
        return cls(floor, num_segments / num_tokens, num_segments / excess)

    def surprise(self, score: Column, num_tokens: Column) -> Column:
        """Return the negative log p-value of a segment with this score in a clean text of ``num_tokens`` tokens."""
        log_expected = log(self.rate * num_tokens) - self.decay * (score - self.floor)
        return when(log_expected < -30, -log_expected).otherwise(
            -log(-expm1(-exp(log_expected)))
        )

    def total_surprise(self, scan: Column) -> Column:
        """Sum ``surprise`` over all segments of a text."""
        surprisals = transform(
            scan["segments"],
            lambda segment: self.surprise(segment["score"], scan["tokens"]),
        )
        return aggregate(surprisals, lit(0.0), lambda acc, surprisal: acc + surprisal)


@dataclass(frozen=True)
class ToxicityModel:
    """Model trained by ``fit_toxicity``. Its size is 16 MB regardless of the amount of training data."""

    scoring: ScoringParams
    counts: np.ndarray
    chance: GumbelDistribution
    intercept: float
    slope: float


def _select_training_texts(
    docs: DataFrame, labels: DataFrame, max_labels: int
) -> DataFrame:
    """Sample labelled texts and deduplicate by label and MinHash so near-duplicates are not overweighted."""

    @arrow_udf("long")
    def compute_minhash(texts: pa.Array) -> pa.Array:
        hashes = [
            min(map(xxhash.xxh3_64_intdigest, shingles(text.as_py(), 3)), default=0)
            for text in texts
        ]
        return pa.array(np.array(hashes, np.uint64).view(np.int64))

    valid_labels = labels.where(
        col("doc_id").isNotNull() & col("toxic").cast("int").isin(0, 1)
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("long")).alias("label")
    )
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_labels)
    texts = docs.select("doc_id", utf8_bytes("text").alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    hashed_texts = texts.withColumn("signature", compute_minhash("text"))
    return (
        hashed_texts.groupBy("signature", "label")
        .agg(F.min("text").alias("text"))
        .select("text", "label")
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, FEATURES), np.int32)
    for batch in batches:
        for row_slice, texts in iter_text_chunks(batch["text"], _PORTION_BYTES):
            Tokens(texts).count_into(counts, batch["label"][row_slice].to_numpy())
    nonzero_indices = np.flatnonzero(counts)
    yield pa.record_batch(
        {
            "cell": nonzero_indices.astype(np.int32),
            "texts": counts.ravel()[nonzero_indices],
        }
    )


def _collect_feature_counts(training_texts: DataFrame) -> np.ndarray:
    partial_counts = training_texts.mapInArrow(_count_features, "cell int, texts int")
    sparse_counts = (
        partial_counts.groupBy("cell")
        .agg(F.sum("texts").cast("int").alias("texts"))
        .toArrow()
    )
    counts = np.zeros((2, FEATURES), np.int32)
    counts.put(sparse_counts["cell"].to_numpy(), sparse_counts["texts"].to_numpy())
    return counts


def _scan(scoring: ScoringParams, counts: Broadcast, *label_cols: str) -> Column:
    """Return the ``tokens`` count and ``segments`` of ``text``, using leave-one-out counts if a label is given."""

    @arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def scan_segments(texts: pa.Array, *labels: pa.Array) -> pa.Array:
        scans = []
        for row_slice, chunk in iter_text_chunks(texts, _PORTION_BYTES):
            tokens = Tokens(chunk)
            log_odds = scoring.log_odds(
                tokens, counts.value, *[label[row_slice].to_numpy() for label in labels]
            )
            scans += zip(
                np.diff(tokens.bounds).tolist(),
                scoring.segments(tokens, log_odds),
                strict=True,
            )
        return pa.array(scans, _SCAN_RESULT_TYPE)

    return scan_segments(utf8_bytes("text"), *label_cols)


def _fit_logistic(examples: DataFrame) -> tuple[float, float]:
    """Fit Platt scaling on a histogram of ``evidence`` and ``label``; return the intercept and non-negative slope."""
    bins = examples.groupBy(F.round("evidence", 2), "label").count().collect()
    evidence, labels, counts = np.array(sorted(bins), float).reshape(-1, 3).T
    num_toxic = counts @ labels
    num_clean = counts @ (1 - labels)
    targets = np.where(
        labels == 1, (num_toxic + 1) / (num_toxic + 2), 1 / (num_clean + 2)
    )
    inputs = np.array([np.ones_like(evidence), evidence])
    baseline = (math.log((num_toxic + 1) / (num_clean + 1)), 0.0)
    weights, l2_penalty = np.array(baseline), 0.01
    for _ in range(200):
        predictions = (1 + np.tanh(weights @ inputs / 2)) / 2
        hessian = (
            inputs * counts * predictions * (1 - predictions)
        ) @ inputs.T + l2_penalty * np.eye(2)
        step = np.linalg.solve(
            hessian, inputs @ (counts * (targets - predictions)) - l2_penalty * weights
        )
        weights += step / max(np.abs(step).max(), 1)
    return tuple(weights.tolist()) if weights[1] > 0 else baseline


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = 50_000,
    scoring: ScoringParams | None = None,
) -> ToxicityModel:
    """Train a model on the full texts in ``docs`` (doc_id, text) labelled 0 or 1 in ``labels`` (doc_id, toxic).

    At most ``max_labels`` labelled ids are sampled by hash, which bounds the size of the broadcast.
    Calibration scores each text with leave-one-out counts. Null labels and labels with no matching
    document are ignored. An id with multiple labels is toxic if any of them is 1.
    """
    scoring = scoring or ScoringParams()
    training_texts = materialize(_select_training_texts(docs, labels, max_labels))
    counts = _collect_feature_counts(training_texts)
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(counts)
    scans = materialize(
        training_texts.select(
            "label", _scan(scoring, broadcast_counts, "label").alias("scan")
        )
    )
    null_distribution = GumbelDistribution.fit(
        scans.where("label = 0").select("scan.*"), scoring.min_log_odds
    )
    examples = scans.withColumn(
        "evidence", log1p(null_distribution.total_surprise(col("scan")))
    )
    return ToxicityModel(scoring, counts, null_distribution, *_fit_logistic(examples))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, significance: float = 0.01
) -> DataFrame:
    """Add ``score``, the probability that a row's full ``text`` is toxic, and its significant ``passages``.

    A passage is a half-open word range with a score and a ``p_value``, the probability of a segment scoring
    at least as high in a clean text of the same length. Scoring uses only ``text`` and requires no shuffle.

    Texts with no segments score 0. This includes null and empty texts, and all texts if the model was trained
    without toxic labels. Identical texts get identical scores, duplicate rows are preserved, and empty input
    gives empty output.
    """
    scope = TempColumnScope(docs)
    scan = scope.keep(
        _scan(model.scoring, docs.sparkSession.sparkContext.broadcast(model.counts))
    )

    def with_p_value(segment: Column) -> Column:
        return segment.withField(
            "p_value", exp(-model.chance.surprise(segment["score"], scan["tokens"]))
        )

    surprisal = scope.keep(model.chance.total_surprise(scan))
    significance_weight = 1 - exp(-surprisal)
    return scope.finish(
        score=significance_weight
        / (1 + exp(-model.intercept - model.slope * log1p(surprisal))),
        passages=F.filter(
            transform(scan["segments"], with_p_value),
            lambda segment: segment["p_value"] < significance,
        ),
    )
