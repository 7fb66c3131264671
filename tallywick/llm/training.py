"""Shared training utilities for text classifiers: bounded sampling of labelled texts and score calibration."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, crc32, octet_length, xxhash64

from tallywick.functions.columns import as_column, isin_numbers
from tallywick.llm.frames import sanitize_text
from tallywick.session import stored

_CLASSES = (0, 1)
_CALIBRATION_PENALTY = 0.02
_CALIBRATION_STEPS = 200


def in_fold(id_column: str, num_folds: int, fold: int) -> Column:
    """Return a predicate for membership in ``fold``. Uses the CRC-32 of the id string, so any tool can reproduce it."""
    return crc32(as_column(id_column).cast("string")) % num_folds == fold


@dataclass(frozen=True)
class LabelledSample:
    """Distinct texts in pseudo-random order, their binary labels, and the positive rate over all labelled rows."""

    texts: list[str]
    labels: np.ndarray
    prior: float

    @classmethod
    def draw(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_column: str,
        max_rows: int,
        max_bytes: int,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> LabelledSample:
        """Sample untruncated texts by hash, up to ``max_rows`` texts and ``max_bytes`` in total per class.

        Excludes labels other than 0 and 1, labels with no matching document, null ids and empty texts.
        """
        texts_df = docs.select(
            as_column(id_column).alias("id"), sanitize_text(text_column).alias("text")
        )
        labels_df = labels.select(
            as_column(id_column).alias("id"),
            as_column(label_column).try_cast("int").alias("label"),
        )
        labels_df = (
            labels_df.where(col("label").isin(*_CLASSES))
            .join(texts_df.select("id"), "id", "semi")
            .distinct()
        )
        labels_df = stored(labels_df, "labels")
        class_counts = dict(labels_df.groupBy("label").count().collect())
        sampled_labels_df = _limit_per_class(labels_df, xxhash64("id"), max_rows)
        metadata_columns = [
            xxhash64("label", "text").alias("key"),
            octet_length("text").alias("bytes"),
        ]
        sample_df = stored(
            texts_df.join(broadcast(sampled_labels_df), "id").select(
                "label", "text", *metadata_columns
            ),
            "sample",
        )

        remaining_bytes = dict.fromkeys(_CLASSES, max_bytes)
        keys = []
        sizes_df = _limit_per_class(
            sample_df.select("key", "label", "bytes").distinct(), col("key"), max_rows
        )
        for key, label, size in sorted(sizes_df.collect()):
            if 0 < size <= remaining_bytes[label]:
                remaining_bytes[label] -= size
                keys.append(key)
        rows = sorted(
            sample_df.where(isin_numbers("key", keys))
            .select("key", "label", "text")
            .distinct()
            .collect()
        )
        prior = (class_counts.get(1, 0) + 1) / (sum(class_counts.values()) + 2)
        return cls(
            [row.text for row in rows],
            np.array([row.label for row in rows], dtype=np.int64),
            prior,
        )

    def has_both_classes(self) -> bool:
        return 0 < self.labels.sum() < len(self.labels)

    def weights(self) -> np.ndarray:
        """Return sample weights with mean 1 that restore the class distribution of the full labelled dataset."""
        target_counts = np.array([1 - self.prior, self.prior]) * len(self.labels)
        return (
            target_counts[self.labels]
            / np.bincount(self.labels, minlength=2)[self.labels]
        )


@dataclass(frozen=True)
class Calibration:
    """Logistic calibration that maps a few text features to the positive class probability (Platt, 1999)."""

    slopes: np.ndarray
    intercept: float

    @classmethod
    def fit(cls, features: np.ndarray, sample: LabelledSample) -> Calibration:
        """Fit with Newton's method and weak L2 regularisation towards the prior.

        If either class is missing, the model predicts the prior for every text.
        """
        design = np.column_stack([features, np.ones(len(features))])
        weights = sample.weights()
        prior_logit = np.log(sample.prior / (1 - sample.prior))
        coefs = np.zeros(design.shape[1])
        signs = 2 * sample.labels - 1

        def loss(candidate: np.ndarray) -> float:
            log_losses = np.logaddexp(0, -signs * (design @ candidate + prior_logit))
            return (
                weights @ log_losses + _CALIBRATION_PENALTY * candidate @ candidate / 2
            )

        for _ in range(_CALIBRATION_STEPS if sample.has_both_classes() else 0):
            probabilities = _sigmoid(design @ coefs + prior_logit)
            gradient = (
                design.T @ (weights * (probabilities - sample.labels))
                + _CALIBRATION_PENALTY * coefs
            )
            hessian = (
                design.T * (weights * probabilities * (1 - probabilities))
            ) @ design
            step = np.linalg.solve(
                hessian + _CALIBRATION_PENALTY * np.eye(len(coefs)), gradient
            )
            if step @ gradient < 1e-9:
                break
            while loss(coefs - step) > loss(coefs):
                step /= 2
            coefs = coefs - step
        return cls(coefs[:-1], float(coefs[-1] + prior_logit))

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(features @ self.slopes + self.intercept)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _limit_per_class(df: DataFrame, order_by: Column, limit: int) -> DataFrame:
    negatives, positives = (
        df.where(col("label") == label).orderBy(order_by).limit(limit)
        for label in _CLASSES
    )
    return negatives.unionByName(positives)
