"""Copies of benchmark items in documents, exact, edited or paraphrased in part.

Every run of ``SEED`` words of an item is a seed; a shorter item is its own. Where a document
has one, its words around that place are aligned with the item by the Smith-Waterman
recurrence, which allows for changed, added and missing words. Rare seeds nearly always
stand in a copy. Common ones stand anywhere, so a place is aligned only if enough of the
item's words are around it to reach the score that counts; that loses no copy. Case and
punctuation do not count. A copy without ``SEED`` successive words of the item left is not
found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.components import cut
from tallyhouse.llm.tokens import slices, small_batches
from tallyhouse.llm.words import Words, mix

SEED = 3
MATCH, MISS = 2, -1  # points for an equal word, and for a changed, added or missing one
BENCHMARK_BYTES = 32 << 20  # item texts that are sent and looked up together
AT_ONCE = 4_000_000  # cells of the alignments worked out together


def _seeds(words: np.ndarray, length: int = SEED) -> np.ndarray:
    count = max(0, len(words) - length + 1)
    rolled = np.zeros(count, np.uint64)
    for k in range(length):
        rolled = mix(rolled * np.uint64(3) + words[k : k + count])
    return rolled


class Items:
    """The benchmark items' words and seeds, and the ``lengths`` that seeds have."""

    def __init__(self, ids: pa.Array, texts: pa.Array):
        found = Words(texts, split_marks=True)
        self.ids = ids
        self.words = [found.hashes[a:b] for a, b in zip(found.rows, found.rows[1:])]
        self.lengths = sorted({min(SEED, len(words)) for words in self.words} - {0})
        seeds = [_seeds(words, min(SEED, len(words))) if len(words) else words for words in self.words]
        self.seeds = np.concatenate([np.zeros(0, np.uint64), *seeds])
        self.item = np.repeat(np.arange(len(seeds)), [len(s) for s in seeds])
        self.place = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(s)) for s in seeds)])
        order = np.argsort(self.seeds, kind="stable")
        self.seeds, self.item, self.place = self.seeds[order], self.item[order], self.place[order]
        self.distinct, self.first = np.unique(self.seeds, return_index=True)

    def find(self, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of a text's seeds are an item's, and which distinct seed each is."""
        if not len(self.distinct):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        place = np.minimum(np.searchsorted(self.distinct, seeds), len(self.distinct) - 1)
        at = np.flatnonzero(self.distinct[place] == seeds)
        return at, place[at]


def align(item: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Each window's best local alignment with the item, as a share of a full match."""
    width = windows.shape[1]
    slope = -MISS * np.arange(width, dtype=np.int32)
    above = np.zeros((len(windows), width + 1), np.int32)
    best = np.zeros(len(windows), np.int32)
    for word in item:
        here = above[:, :-1] + np.where(windows == word, MATCH, MISS).astype(np.int32)
        np.maximum(here, above[:, 1:] + MISS, out=here)
        np.maximum(here, 0, out=here)
        here = np.maximum.accumulate(here + slope, axis=1) - slope  # words only the text has
        above[:, 1:] = here
        np.maximum(best, here.max(axis=1), out=best)
    return best / (MATCH * len(item))


def matches(texts: pa.Array, items: Items, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, item and score of every pair that aligns well enough, in order of texts."""
    found = Words(texts, split_marks=True)
    hits = [np.zeros((3, 0), np.int64)]
    for length in items.lengths:
        at, seed = items.find(_seeds(found.hashes, length))
        text = np.searchsorted(found.rows, at, "right") - 1
        inside = at + length <= found.rows[text + 1]
        hits.append(np.stack([at, seed, text])[:, inside])
    at, seed, text = np.concatenate(hits, axis=1)
    last = np.append(items.first[1:], len(items.seeds))
    times = (last - items.first)[seed]
    use = np.repeat(items.first[seed], times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    at, text, item = np.repeat(at, times), np.repeat(text, times), items.item[use]
    start = at - items.place[use]
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for i in np.unique(item):
        words = items.words[i]
        slack = len(words) // 4 + 2
        own = item == i
        places = np.unique(np.column_stack([text[own], start[own] // slack]), axis=0)
        width = len(words) + 4 * slack
        step = max(1, AT_ONCE // width)
        for part in (places[k : k + step] for k in range(0, len(places), step)):
            index = (part[:, 1] * slack - slack)[:, None] + np.arange(width)
            outside = (index < found.rows[part[:, 0]][:, None]) | (index >= found.rows[part[:, 0] + 1][:, None])
            windows = found.hashes[np.clip(index, 0, len(found.hashes) - 1)]
            windows[outside] = 0
            # No alignment matches more words than stand in the window.
            enough = np.isin(windows, words).sum(axis=1) >= least * len(words)
            part, windows = part[enough], windows[enough]
            score = align(words, windows)
            good = score >= least
            out.append((part[good, 0], np.full(good.sum(), i), score[good]))
    if not out:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    text, item, score = (np.concatenate(x) for x in zip(*out))
    order = np.lexsort((-score, item, text))
    text, item, score = text[order], item[order], score[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (item[1:] != item[:-1])
    return text[new], item[new], score[new]


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, least: float = 0.4) -> DataFrame:
    """All rows and columns of ``docs`` and ``leaks``: the items found in the text.

    ``leaks`` is an array of (item_id, score), by item; a score of 1 is a whole copy, and
    ``least`` is the lowest that counts. ``benchmark`` has item_id and text; an item without
    an item_id is found too, and named by a null. A null text is empty, and an item without
    words is never found. The benchmark is sent to the tasks in parts of about
    ``BENCHMARK_BYTES``, one after another, and the documents are written out between them.
    """
    small_batches(docs)
    benchmark = benchmark.filter("text is not null").select("item_id", F.col("text").cast("string"))
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // BENCHMARK_BYTES + 1
    for k in range(parts):
        rows = benchmark.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == k).toArrow()
        items = Items(rows.column("item_id").combine_chunks().cast(pa.int64()), rows.column("text"))
        found = _leaks(items, least)(F.col("text").cast("string"))
        if k:  # written out, so that no plan and no worker holds two parts
            docs, found = cut(docs), F.concat("leaks", found)
        docs = docs.withColumn("leaks", found)
    return docs.withColumn("leaks", F.array_sort("leaks"))


def _leaks(items: Items, least: float):
    kind = pa.struct([("item_id", pa.int64()), ("score", pa.float64())])

    @F.arrow_udf("array<struct<item_id: bigint, score: double>>")
    def leaks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [pa.array([], pa.list_(kind))]
            for part in slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
                text, item, score = matches(part.column("text"), items, least)
                pairs = pa.StructArray.from_arrays([items.ids.take(pa.array(item)), pa.array(score)], fields=list(kind))
                ends = np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32)
                parts.append(pa.ListArray.from_arrays(pa.array(ends), pairs))
            yield pa.concat_arrays(parts)

    return leaks
