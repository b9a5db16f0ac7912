"""Shared classifier utilities: size-limited sampling of labelled texts and score calibration."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.errors import QuaysideError
from quayside.llm.rows import bounded_lookup_join
from quayside.operators.joins import join_local_rows

_NEWTON_STEPS = 50


def is_in_fold(num_folds: int, fold: int) -> Column:
    """Check whether ``crc32(str(doc_id)) % num_folds`` equals ``fold``. Null ids are in no fold."""
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    return remainder.eqNullSafe(fold)


@dataclass(frozen=True)
class SampleLimits:
    """Training sample limits: distinct ``labels`` overall, and ``texts`` and ``bytes`` per label.

    Texts are sampled by hash, so reruns are deterministic, and are never truncated.
    """

    texts: int
    bytes: int
    labels: int = 1000


def _downsample_by_label(
    df: DataFrame, sample_hash: Column, limits: SampleLimits
) -> DataFrame:
    """Sample about ``limits.texts`` rows per ``label``, adding its row count as ``population``."""
    counts_df = df.groupBy("label").count().limit(limits.labels + 1)
    label_counts = counts_df.collect()
    if len(label_counts) > limits.labels:
        raise QuaysideError(
            f"over {limits.labels} different labels: raise SampleBound.labels"
        )
    schema = counts_df.withColumnRenamed("count", "population").schema
    hashed_df = df.withColumn("draw", F.shiftrightunsigned(sample_hash, 11) / 2.0**53)
    joined_df = join_local_rows(hashed_df, label_counts, schema, ["label"])
    return joined_df.filter(F.col("draw") * F.col("population") < limits.texts)


def _apply_sample_limits(df: DataFrame, limits: SampleLimits) -> DataFrame:
    # Deduplicate, since a single text may account for many of a label's rows.
    distinct_df = df.filter(F.octet_length("text").between(1, limits.bytes))
    distinct_df = distinct_df.select("label", "text", "population").distinct()
    label_window = Window.partitionBy("label").orderBy(F.xxhash64("text", "label"))
    within_limits = (F.row_number().over(label_window) <= limits.texts) & (
        F.sum(F.octet_length("text")).over(label_window) <= limits.bytes
    )
    weight = F.col("population") / F.count("*").over(Window.partitionBy("label"))
    sample_df = distinct_df.withColumn("fits", within_limits).filter("fits")
    return sample_df.select("label", "text", weight.alias("weight"))


def sample_by_column(
    docs_df: DataFrame, label_col: str, limits: SampleLimits
) -> DataFrame:
    """Sample distinct, non-empty ``text`` values for each non-null value of ``label_col``.

    The column is returned as ``label``. ``weight`` is the number of rows each text represents.
    """
    labelled_df = docs_df.select(F.col(label_col).cast("string").alias("label"), "text")
    sampled_df = _downsample_by_label(
        labelled_df.filter(F.isnotnull("label")), F.xxhash64("text"), limits
    )
    return _apply_sample_limits(sampled_df, limits)


def sample_by_table(
    docs_df: DataFrame, labels_df: DataFrame, label_col: str, limits: SampleLimits
) -> DataFrame:
    """Like :func:`sample_by_column`, but with 0/1 labels from a table joined on ``doc_id``.

    Other values and null ids are ignored. A document that has both labels counts for both.
    """
    valid_df = labels_df.filter(F.col(label_col).isin(0, 1) & F.isnotnull("doc_id"))
    valid_df = valid_df.select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    ).distinct()
    sampled_df = _downsample_by_label(valid_df, F.xxhash64("doc_id"), limits)
    texts_df = bounded_lookup_join(
        docs_df.select("doc_id", "text"), sampled_df, "doc_id", sampled_df.count()
    )
    return _apply_sample_limits(texts_df, limits)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


@dataclass(frozen=True)
class Calibration:
    """A logistic model that maps one or a few raw scores to the probability of label 1."""

    slopes: np.ndarray
    intercept: float

    def log_odds(self, scores: np.ndarray) -> np.ndarray:
        return scores @ self.slopes + self.intercept

    def probability(self, scores: np.ndarray) -> np.ndarray:
        return sigmoid(self.log_odds(scores))

    @classmethod
    def fit(
        cls, scores: np.ndarray, labels: np.ndarray, weights: np.ndarray | None = None
    ) -> Calibration:
        """Fit Platt scaling on one row of scores per example. With no examples, predict 0.5."""
        if not len(labels):
            return cls(np.zeros(scores.shape[1]), 0.0)
        weights = np.ones(len(labels)) if weights is None else weights / weights.mean()
        # Smooth the 0/1 targets to keep the coefficients finite when the labels are separable.
        num_pos = np.count_nonzero(labels)
        targets = np.where(
            labels, (num_pos + 1) / (num_pos + 2), 1 / (len(labels) - num_pos + 2)
        )
        mean = scores.mean(axis=0)
        scale = np.where(np.ptp(scores, axis=0) > 0, scores.std(axis=0), 1)
        features = np.column_stack([(scores - mean) / scale, np.ones(len(labels))])
        ridge = 1e-3 * np.eye(features.shape[1])

        def loss(coefs: np.ndarray) -> float:
            log_odds = features @ coefs
            log_losses = np.logaddexp(0, log_odds) - targets * log_odds
            return weights @ log_losses + coefs @ ridge @ coefs / 2

        coefs = np.zeros(features.shape[1])
        for _ in range(_NEWTON_STEPS):
            probs = sigmoid(features @ coefs)
            gradient = features.T @ (weights * (probs - targets)) + ridge @ coefs
            hessian = (features.T * (weights * probs * (1 - probs))) @ features + ridge
            step = np.linalg.solve(hessian, gradient)
            if gradient @ step < 1e-9:
                break
            coefs = min(
                (coefs - step / 4**backtracks for backtracks in range(4)), key=loss
            )
        slopes = coefs[:-1] / scale
        return cls(slopes, float(coefs[-1] - slopes @ mean))
