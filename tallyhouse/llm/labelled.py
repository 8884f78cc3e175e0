"""What the classifiers of documents share: bounded training samples and calibration."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.tokens import slices


def training_sample(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """At most ``most`` labelled documents: (text, label, check).

    ``labels`` has one or more rows (doc_id, label) of 0 or 1; the larger label counts and
    nulls do not. The sample is drawn by a hash of doc_id, so it does not depend on the
    order of rows. ``check`` marks the fifth that is kept for calibration.
    """
    one = labels.filter("doc_id is not null and label is not null").groupBy("doc_id").agg(F.max("label").alias("label"))
    drawn = F.xxhash64("doc_id", F.lit("sample"))
    sample = one.withColumn("drawn", drawn).orderBy("drawn", "doc_id").limit(most)
    sample = sample.select("doc_id", "label", (F.pmod("drawn", F.lit(5)) == 0).alias("check"))
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return texts.join(F.broadcast(sample), "doc_id").select("text", "label", "check")


def calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of the logistic curve that turns margins into probabilities.

    Newton's method on smoothed targets, so that separable classes keep a finite slope.
    """
    ones = int(labels.sum())
    zeros = len(labels) - ones
    if not ones or not zeros:
        return 0.0, float(np.log((ones + 1) / (zeros + 1)))
    center, spread = margins.mean(), margins.std() or 1.0
    x = np.column_stack([(margins - center) / spread, np.ones(len(margins))])
    target = np.where(labels > 0, (ones + 1) / (ones + 2), 1 / (zeros + 2))
    weights = np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (target - p) - 1e-3 * weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), slope)
        weights += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(weights[0] / spread), float(weights[1] - weights[0] * center / spread)


def probability(margins: np.ndarray, curve: tuple[float, float]) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(curve[0] * margins + curve[1], -700, 700)))


def by_slices(texts: pa.Array, score: Callable[[pa.Array], np.ndarray]) -> pa.Array:
    """A score for each text, worked out in runs of texts of bounded size."""
    batch = pa.RecordBatch.from_arrays([texts], ["text"])
    scores = [score(part.column("text")) for part in slices(batch, "text")]
    return pa.array(np.concatenate([np.zeros(0), *scores]), pa.float64())
