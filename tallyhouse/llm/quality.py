"""A quality classifier on how texts are written: naive Bayes support vectors.

The features are n-grams of word shapes (case, length, closing punctuation, and whether a
word repeats the one before), so the model carries over to words and languages it has not
met. Each n-gram's presence is scaled by the log ratio of its frequencies in the two
classes, and a linear hinge-loss model is fitted to them by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.labelled import by_slices, calibrate, probability, training_sample
from tallyhouse.llm.tokens import slices, small_batches
from tallyhouse.llm.words import Words, mix

SLOTS = 1 << 18  # n-grams are hashed to as many features
ORDER = 3


def shapes(found: Words) -> np.ndarray:
    """A number for each word that tells how it is written, not what it says."""
    byte = np.arange(256)
    upper, lower = (byte >= 65) & (byte <= 90), (byte >= 97) & (byte <= 122)
    mark = (byte < 128) & ~upper & ~lower & ~((byte >= 48) & (byte <= 57))

    def count(kind: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(kind[found.data], dtype=np.int32)])
        return sums[found.ends] - sums[found.starts]

    size = found.ends - found.starts
    if not len(size):
        return np.zeros(0, np.uint64)
    capitals, small, marks = count(upper), count(lower), count(mark)
    case = np.select([capitals == 0, small == 0, capitals == 1], [0, 1, 2], 3)
    last = found.data[found.ends - 1]
    closing = np.where(mark[last], last, 0).astype(np.int64)
    repeats = np.concatenate([[False], found.hashes[1:] == found.hashes[:-1]])
    parts = [(case, 4), (np.minimum(marks, 3), 4), (np.searchsorted([2, 4, 8], size, "right"), 4), (closing, 128), (repeats, 2)]
    shape = np.zeros(len(size), np.int64)
    for part, kinds in parts:
        shape = shape * kinds + part
    return mix(shape.astype(np.uint64) + np.uint64(1))


def features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's distinct features."""
    found = Words(texts)
    shape, rows = shapes(found), found.rows
    grams = np.full((ORDER, len(shape)), SLOTS)
    gram = np.zeros(len(shape), np.uint64)
    for n in range(min(ORDER, len(shape))):
        gram = mix(gram[: len(shape) - n] * np.uint64(3) + shape[n:])
        grams[n, : len(gram)] = gram % np.uint64(SLOTS)
    for n in range(1, ORDER):  # n-grams that run on into the next text
        for k in range(n):
            crossing = rows[1:] - 1 - k
            grams[n, crossing[crossing >= 0]] = SLOTS
    last = np.zeros(SLOTS + 1, np.int64)
    for begin, end in zip(rows[:-1].tolist(), rows[1:].tolist()):
        own = grams[:, begin:end].ravel()
        places = np.arange(len(own))
        last[SLOTS] = -1
        last[own] = places
        own = own[last[own] == places]  # one place of each feature
        yield own[own < SLOTS]


def fit(samples: list[np.ndarray], labels: np.ndarray, cost: float = 0.1, rounds: int = 20) -> np.ndarray:
    """Weights of all features, and the intercept at the end.

    ``samples`` hold the features present. Dual coordinate descent for the hinge loss: one
    multiplier per sample, bounded by ``cost``, is set to its best value in turn.
    """
    sign = np.where(labels > 0, 1.0, -1.0)
    counts = [np.ones(SLOTS), np.ones(SLOTS)]
    for sample, label in zip(samples, labels):
        counts[int(label > 0)][sample] += 1
    ratio = np.log((counts[1] / counts[1].sum()) / (counts[0] / counts[0].sum()))
    ratio = np.append(ratio, 1.0)
    scaled = [ratio[np.append(s, SLOTS)] for s in samples]
    places = [np.append(s, SLOTS) for s in samples]
    norms = np.array([x @ x for x in scaled])
    weights, dual = np.zeros(SLOTS + 1), np.zeros(len(samples))
    order, rng = np.arange(len(samples)), np.random.default_rng(7)
    for _ in range(rounds):
        rng.shuffle(order)
        moved = 0.0
        for i in order:
            slack = sign[i] * (weights[places[i]] @ scaled[i]) - 1
            new = min(max(dual[i] - slack / norms[i], 0.0), cost)
            if new != dual[i]:
                weights[places[i]] += (new - dual[i]) * sign[i] * scaled[i]
                moved = max(moved, abs(new - dual[i]))
                dual[i] = new
        if moved < 1e-4 * cost:
            break
    return weights * ratio


def margins(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    sums = (weights[present].sum() for present in features(texts))
    return np.fromiter(sums, np.float64, len(texts)) + weights[SLOTS]


def _featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            blobs = [present.astype(np.int32).tobytes() for present in features(part.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(blobs, pa.binary()), part.column("label"), part.column("check")],
                ["features", "label", "check"],
            )


def train(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> tuple[np.ndarray, tuple[float, float]]:
    """Weights and calibration learnt from at most ``most`` labelled documents.

    ``labels`` has columns doc_id and label (1: good). What the driver gets is the sample's
    features, a few hundred numbers a document. Without labels every score is a half.
    """
    sample = training_sample(docs, labels.withColumn("label", F.col("label").cast("int")), most)
    rows = sample.mapInArrow(_featurize, "features binary, label int, check boolean").toArrow()
    samples = [np.frombuffer(x.as_py(), np.int32) for x in rows.column("features")]
    label, check = (np.array(rows.column(name).to_pylist()) for name in ("label", "check"))
    learnt = [i for i in range(len(samples)) if not check[i]] or list(range(len(samples)))
    if not samples:
        return np.zeros(SLOTS + 1), (0.0, 0.0)
    weights = fit([samples[i] for i in learnt], label[learnt])
    held = [i for i in range(len(samples)) if check[i]] or learnt
    margin = np.array([weights[samples[i]].sum() + weights[SLOTS] for i in held])
    return weights, calibrate(margin, label[held])


def score_quality(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> DataFrame:
    """All rows and columns of ``docs`` and ``quality``, from 0 to 1 (higher: more likely good).

    Only ``text`` is looked at; a null text is empty, and an empty one gets the score of a
    text without features. ``quality`` replaces a column of that name.
    """
    small_batches(docs)
    weights, curve = train(docs, labels, most)

    @F.arrow_udf("double")
    def quality(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield by_slices(texts, lambda part: probability(margins(part, weights), curve))

    return docs.withColumn("quality", quality(F.col("text").cast("string")))
