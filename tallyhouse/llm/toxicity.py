"""Toxicity scores from two class-conditional Kneser-Ney models of words in context.

An expression, a word or a pair of words, counts by the number of different words it
follows, not by how often it occurs, so copied passages teach nothing new. Each class's
counts are discounted, and the freed mass goes to counts that both classes share, so a
rare expression says the same in either. A pair's shared part leans towards a class as its
second word does; so a word keeps its meaning in contexts that a class has not met.

A text is compared word by word: how much likelier is each, after the one before it, in
toxic text? The margin is the logarithm of the power mean of these ratios over the whole
text. Like a plain mean of log-likelihoods it does not grow with the text, but a few
insults are not drowned by thousands of ordinary words, which only lower it.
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

POWER = 3.0  # of the mean over a text's words: 1 is the plain mean of the ratios
DISCOUNT = 3.0  # expressions with fewer contexts in a class are left to the shared counts
BUCKETS = 64
WORD, PAIR, BEFORE = range(3)  # what is counted: a word, a pair, and all pairs after a word
_PAIR = np.uint64(0xD1342543DE82EF95)

PACKED = "bucket bigint, keys binary, contexts binary, firsts binary"
COUNTED = "kind bigint, key bigint, first bigint, ordinary bigint, toxic bigint"


def after(found: Words, words: np.ndarray) -> np.ndarray:
    """What stands before each word of ``found``, given what stands at each; 0 before a text."""
    before = np.concatenate([np.zeros(min(1, len(words)), np.uint64), words[:-1]])
    starts = found.rows[:-1]
    before[starts[starts < len(words)]] = 0
    return before


def pairs_of(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix(before * _PAIR + words)


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct contexts of each batch's expressions, by class and dealt to buckets."""
    for batch in batches:
        for part in slices(batch, "text"):
            found = Words(part.column("text"))
            words = found.hashes
            before = after(found, words)
            pairs = pairs_of(before, words)
            threes = pairs_of(after(found, before), pairs)
            toxic = np.repeat(part.column("label").to_numpy() > 0, np.diff(found.rows)).astype(np.uint64)
            rows = []
            for kind, key, context in ((WORD, words, pairs), (PAIR, pairs, threes), (BEFORE, before, threes)):
                context, first = np.unique(context & ~np.uint64(1) | toxic, return_index=True)
                key, own = key[first], before[first]
                bucket = (key % np.uint64(BUCKETS)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                cuts = np.searchsorted(bucket[order], np.arange(BUCKETS + 1))
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    rows.append((kind * BUCKETS + k, *(x[order[a:b]].tobytes() for x in (key, context, own))))
            columns = [pa.array(x, kind) for x, kind in zip(zip(*rows), [pa.int64()] + 3 * [pa.binary()])]
            yield pa.RecordBatch.from_arrays(columns, ["bucket", "keys", "contexts", "firsts"])


def _count(packed: pa.Table) -> pa.Table:
    """The expressions of one bucket with many contexts, and a row without key for the rest."""
    key, context, first = (
        np.frombuffer(b"".join(packed.column(c).to_pylist()), np.uint64) for c in ("keys", "contexts", "firsts")
    )
    context, place = np.unique(context, return_index=True)
    key, one, which = np.unique(key[place], return_index=True, return_inverse=True)
    toxic = np.bincount(which[context % np.uint64(2) == 1], minlength=len(key))
    ordinary = np.bincount(which, minlength=len(key)) - toxic
    keep = toxic + ordinary > DISCOUNT
    known = int(keep.sum())
    return pa.table(
        {
            "kind": np.full(known + 1, packed.column("bucket")[0].as_py() // BUCKETS),
            "key": pa.array([*key[keep].view(np.int64).tolist(), None], pa.int64()),
            "first": np.append(first[place][one][keep].view(np.int64), 0),
            "ordinary": np.append(ordinary[keep], ordinary[~keep].sum()).astype(np.int64),
            "toxic": np.append(toxic[keep], toxic[~keep].sum()).astype(np.int64),
        }
    )


class Lookup:
    """Rows of numbers by key; an unknown key has the row ``other``."""

    def __init__(self, keys: np.ndarray, rows: np.ndarray, other: list[float]):
        order = np.argsort(keys)
        self.keys, self.rows = keys[order], np.vstack([rows[order], np.array([other], float)])

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return self.rows[np.zeros(len(keys), np.int64)]
        place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return self.rows[np.where(self.keys[place] == keys, place, -1)]


class Contrast:
    """How much likelier each word is in toxic text after the word before it.

    Every probability is (ordinary, toxic, shared). The counts of an expression's contexts,
    in ordinary and toxic text, come with ``keys`` and ``kinds``; ``firsts`` are the pairs' first
    words, and ``totals`` the contexts of all words.
    """

    def __init__(self, kinds: np.ndarray, keys: np.ndarray, firsts: np.ndarray, counts: np.ndarray, totals: np.ndarray):
        totals = np.maximum(totals, 1)
        counts = np.column_stack([counts, counts.sum(axis=1)]).astype(float)
        left = np.maximum(counts - DISCOUNT, 0)

        word = kinds == WORD
        own = left[word][:, :2] / totals
        freed = 1 - own.sum(axis=0)
        shared = counts[word][:, 2:] / totals.sum()
        # How a word leans: its probability in each class, over that in both together.
        likely = own + freed * shared
        lean = likely / (likely @ (totals / totals.sum()))[:, None]
        unknown = freed / (freed @ (totals / totals.sum()))
        self.words = Lookup(keys[word], np.column_stack([lean, shared]), [*unknown, 1 / totals.sum()])

        pair, before = kinds == PAIR, kinds == BEFORE
        after_each = Lookup(keys[before], counts[before], [1, 1, 1])
        own = left[pair] / np.maximum(after_each[firsts[pair]], 1)
        self.pairs = Lookup(keys[pair], own, [0, 0, 0])
        first, which = np.unique(firsts[pair], return_inverse=True)
        taken = np.column_stack([np.bincount(which, column, minlength=len(first)) for column in own.T])
        self.freed = Lookup(first, 1 - taken, [1, 1, 1])

    def ratios(self, found: Words) -> np.ndarray:
        """The log-likelihood ratio of every word in its context."""
        words = found.hashes
        before = after(found, words)
        word, pair, freed = self.words[words], self.pairs[pairs_of(before, words)], self.freed[before]
        shared = pair[:, 2] + freed[:, 2] * word[:, 2]
        likely = pair[:, :2] + freed[:, :2] * shared[:, None] * word[:, :2]
        return np.log(likely[:, 1] / likely[:, 0])

    def margins(self, texts: pa.Array) -> np.ndarray:
        """The power mean of each text's ratios, as a logarithm (no words: 0)."""
        found = Words(texts)
        out, there = np.zeros(len(texts)), np.diff(found.rows) > 0
        if there.any():
            scaled = POWER * self.ratios(found)
            starts = found.rows[:-1][there]
            most = np.maximum.reduceat(scaled, starts)
            sizes = np.diff(found.rows)[there]
            total = np.add.reduceat(np.exp(scaled - np.repeat(most, sizes)), starts)
            out[there] = (most + np.log(total / sizes)) / POWER
        return out


def train(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> tuple[Contrast, tuple[float, float]]:
    """The two models and their calibration, from at most ``most`` labelled documents.

    ``labels`` has columns doc_id and label (1: toxic). The driver gets the expressions with
    many contexts and one number for each document kept for calibration.
    """
    sample = training_sample(docs, labels.withColumn("label", F.col("label").cast("int")), most)
    packed = sample.filter("not check").select("text", "label").mapInArrow(_contexts, PACKED)
    rows = packed.groupBy("bucket").applyInArrow(_count, COUNTED).toArrow()
    counts = np.column_stack([rows.column(c).to_numpy() for c in ("ordinary", "toxic")]).reshape(-1, 2)
    kinds, firsts = rows.column("kind").to_numpy(), rows.column("first").to_numpy().astype(np.int64).view(np.uint64)
    known = rows.column("key").is_valid().to_numpy()
    keys = rows.column("key").fill_null(0).to_numpy().astype(np.int64).view(np.uint64)
    totals = counts[kinds == WORD].sum(axis=0)
    model = Contrast(kinds[known], keys[known], firsts[known], counts[known], totals)
    held = sample.filter("check").select("label", _margin(model)("text").alias("margin")).toArrow()
    return model, calibrate(held.column("margin").to_numpy(), held.column("label").to_numpy())


def _margin(model: Contrast, curve: tuple[float, float] | None = None):
    @F.arrow_udf("double")
    def margin(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield by_slices(texts, lambda x: probability(model.margins(x), curve) if curve else model.margins(x))

    return margin


def score_toxicity(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> DataFrame:
    """All rows and columns of ``docs`` and ``toxicity``, from 0 to 1 (higher: likelier toxic).

    Every word of ``text`` counts and nothing else is looked at; a null text is empty, and an
    empty one compares as even. ``toxicity`` replaces a column of that name. ``most`` bounds
    the labelled documents; rows that share an id are all learnt from.
    """
    small_batches(docs)
    model, curve = train(docs, labels, most)
    return docs.withColumn("toxicity", _margin(model, curve)(F.col("text").cast("string")))
