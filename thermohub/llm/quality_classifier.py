"""A quality classifier learned from trusted positives and unlabelled text.

Positive-unlabelled learning: there is no trusted sample of bad text, only good documents and a
mass of unlabelled ones, of which a share (the class prior) is good too. The non-negative risk
estimator takes the good part out of the unlabelled loss and never lets the rest fall below zero,
so the model cannot fit the unlabelled rows by calling them all bad.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermohub.llm.storage import release_memory, table

#: Most rows of each kind, positive and unlabelled, that a model is fitted on.
FIT_ROWS = 10_000
FIT_STEPS = 800
THRESHOLD = 0.3
FOLDS = 5
FEATURES = 132


def text_features(text: str | None) -> np.ndarray:
    """What a text looks like, whatever its language.

    Square roots of the shares of each ASCII character and of all other bytes, of the words that
    repeat the word before them and of the distinct words; and the log length.
    """
    raw, words = (text or "").encode(), (text or "").split()
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    shares = np.append(counts[:128], counts[128:].sum()) / max(1, len(raw))
    repeated = sum(map(eq, words, words[1:])) / max(1, len(words) - 1)
    distinct = len(set(words)) / max(1, len(words))
    return np.append(np.sqrt([*shares, repeated, distinct]), np.log1p(len(raw)) / 10).astype(np.float32)


class QualityModel:
    """Logistic model on text features."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights, bias

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.weights + self.bias, -30, 30)))


def fit_nonnegative(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = FIT_STEPS, decay: float = 1e-4
) -> QualityModel:
    """Minimise the non-negative risk with the logistic loss, by Adam over all rows.

    Without positives every score is 0.5. When the estimated risk on bad text falls below zero, the
    step goes back along that part instead, as the estimator prescribes.
    """
    weights, bias = np.zeros(FEATURES), 0.0
    if not len(positive) or not len(unlabelled):
        return QualityModel(weights, bias)
    both = np.concatenate([positive, unlabelled]).astype(np.float64)
    centre, spread = both.mean(0), both.std(0) + 1e-2
    good, web = (positive - centre) / spread, (unlabelled - centre) / spread
    chance = lambda margin: 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
    params, first, second = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)
    with_bias = lambda rows, slope: np.append(rows.T @ slope, slope.sum()) / len(rows)
    for step in range(1, steps + 1):
        on_good, on_web = good @ params[:-1] + params[-1], web @ params[:-1] + params[-1]
        bad_risk = np.logaddexp(0, on_web).mean() - prior * np.logaddexp(0, on_good).mean()
        bad_slope = with_bias(web, chance(on_web)) - prior * with_bias(good, chance(on_good))
        slope = -bad_slope if bad_risk < 0 else prior * with_bias(good, chance(on_good) - 1) + bad_slope
        slope[:-1] += decay * params[:-1]
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        params -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    weights = params[:-1] / spread
    return QualityModel(weights, float(params[-1] - centre @ weights))


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fold that never trains. A null id counts as one that does not."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(True))


def _features(docs: DataFrame, ids: DataFrame, limit: int) -> np.ndarray:
    """Features of at most ``limit`` of the documents with these ids, picked by a hash of the id.

    Only ids are shuffled: the few picked ones go to where the texts are.
    """
    picked = F.broadcast(ids.distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_features(value.as_py()).tobytes() for value in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], names=["features"])

    rows = docs.join(picked, "doc_id", "left_semi").select("text").mapInArrow(extract, "features binary").toArrow()
    values = [np.frombuffer(row.as_py(), np.float32) for row in rows.column(0)]
    return np.array(values[: 2 * limit], np.float32).reshape(-1, FEATURES)


def fit_quality(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> QualityModel:
    """Fit on the labelled good documents and a sample of all documents outside the held-out fold.

    The class prior is the share of good ones among all labelled documents of those folds. Labels
    that are null are ignored. At most ``fit_rows`` documents of each kind go to the fit.
    """
    training = docs.select("doc_id", "text").where(~held_out(F.col("doc_id")))
    known = labels.select("doc_id", "quality").where(~held_out(F.col("doc_id")) & F.col("quality").isNotNull())
    prior = known.agg(F.avg(F.col("quality").cast("double"))).first()[0]
    ids = training.select("doc_id")
    good = ids.join(known.where("quality = 1"), "doc_id", "left_semi")
    return fit_nonnegative(_features(training, good, fit_rows), _features(training, ids, fit_rows), prior or 0.0)


def score_quality(docs: DataFrame, model: QualityModel, score: str = "quality_score") -> DataFrame:
    """Add the probability that a document's whole text is good. Null texts count as empty.

    All other columns are kept; a column that already has the name of the score is replaced.
    """
    kept = docs.drop(score)
    at = kept.columns.index("text")

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([text_features(v.as_py()) for v in batch.column(at)], np.float32)
            scores = pa.array(model.score(rows.reshape(-1, FEATURES)), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*batch.schema.names, score])
            release_memory()

    return kept.mapInArrow(score_batches, T.StructType([*kept.schema.fields, T.StructField(score, T.DoubleType())]))


def document_quality(spark: SparkSession, data_dir: str, fit_rows: int = FIT_ROWS) -> DataFrame:
    """Quality score of every document and whether it passes the threshold."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_quality(docs, table(spark, data_dir, "labels"), fit_rows)
    return score_quality(docs, model, "score").select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
