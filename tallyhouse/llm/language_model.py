"""Log-probabilities of texts under a trigram model of the corpus, as a weighted backoff automaton.

The automaton has a state for every pair of successive words, one for every word, and the
root, without context. A state's arcs are the words seen after it. Any other word takes its
failure arc first, to the state that forgets the older word. Counts come from all training
texts and the automaton grows with them, so no task holds it whole: documents are dealt to
blocks, and each block gets just the states and arcs that its own texts can reach.

1. Each block sends the distinct words, pairs and triples of its texts, with their counts in
   its training texts, through the exchange, which tells it their counts in the whole corpus.
2. Each block builds its part of the automaton and runs its texts through it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.exchange import MESSAGE_DDL, Exchange
from tallyhouse.llm.tokens import SHARE_BYTES, shares
from tallyhouse.llm.words import Words, mix

END = np.uint64(0)  # closes every text, and is the state in which the next one starts
SPARE_BITS = 20  # of a pair's or triple's hash, beyond those that number every byte of the corpus
STEPS = 1 << 16  # words read at once from a block's arrays
NO_ARC = 1.0  # stands for the weight of an arc that does not exist; weights are 0 at most
_FACTOR = np.uint64(0xD1342543DE82EF95)


class Block:
    """The words of one block's texts, each text closed by an end, their pairs and triples.

    ``keys`` lists the distinct hashes of each, and ``at`` where each place's own stand there.
    No triple crosses texts: that of a text's first word is a blank.
    """

    def __init__(self, texts: pa.ChunkedArray, shift: int):
        found = Words(texts)
        words = np.insert(found.hashes, found.rows[1:], END)
        self.ends = found.rows + np.arange(len(found.rows))
        self.first = np.zeros(len(words), bool)
        self.first[self.ends[:-1]] = True
        self.keys, self.at = [], []
        del found  # the spans of the words, which take more memory than the texts
        self._number(words)
        grams = self._longer(words, words)
        self._number(grams, shift)
        grams = self._longer(grams, words)
        grams[self.first] = 0
        self._number(grams, shift)

    @staticmethod
    def _longer(grams: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The hash of each place's word after the gram that ends before it; the first comes after an end."""
        before = np.concatenate([[END], grams[:-1]])
        before *= _FACTOR
        before += words
        return mix(before)

    def _number(self, hashes: np.ndarray, shift: int = 0) -> None:
        keys, at = np.unique(hashes >> np.uint64(shift) << np.uint64(shift), return_inverse=True)
        self.keys.append(keys)
        self.at.append(at.astype(np.int32))

    def counts(self, train: np.ndarray) -> list[np.ndarray]:
        """How often each word, pair and triple stands in the texts marked ``train``."""
        learnt = np.repeat(train, np.diff(self.ends))
        return [np.bincount(at[learnt], minlength=len(keys)) for at, keys in zip(self.at, self.keys)]


def _request(exchange: Exchange):
    def run(key: tuple[pa.Scalar, ...], docs: pa.Table) -> pa.Table:
        block = Block(docs.column("text"), exchange.shifts[-1])
        return exchange.send(key[0].as_py(), 0, block.keys, block.counts(docs.column("train").to_numpy()))

    return run


class BackoffAutomaton:
    """The states and arcs one block's texts can reach, with their log10 weights.

    An arc's weight is the word's smoothed probability after its state,
    (c(state, word) + strength * p) / (c(state) + strength), where p is its probability after
    the state that the failure arc leads to. The failure arc carries what that leaves for
    unseen words. Root arcs are add-one word probabilities.
    """

    def __init__(self, block: Block, counts: list[np.ndarray], tokens: int, distinct: int, strength: float):
        self.block, self.counts, self.strength = block, counts, strength
        self.total = tokens + distinct + 1

    def arcs(self, places: np.ndarray) -> tuple[np.ndarray, ...]:
        """What leaves the states at these successive places: arc and failure arc of pair and word, and root arc."""

        def count(order: int, where: np.ndarray) -> np.ndarray:
            return self.counts[order][self.block.at[order][where]].astype(float)

        first, strength = self.block.first[places], self.strength
        pair, triple = count(1, places), count(2, places)
        before = count(0, places - 1)  # the place before the first one is the last one, an end too
        before_pair = np.where(first, 0, count(1, places - 1))  # a text starts in the state of one end
        root = (count(0, places) + 1) / self.total
        after_word = (pair + strength * root) / (before + strength)
        after_pair = (triple + strength * after_word) / (before_pair + strength)
        return (
            np.where((triple > 0) & ~first, np.log10(after_pair), NO_ARC),
            np.log10(strength / (before_pair + strength)),
            np.where(pair > 0, np.log10(after_word), NO_ARC),
            np.log10(strength / (before + strength)),
            np.log10(root),
        )

    def run(self) -> tuple[np.ndarray, np.ndarray]:
        """The weight of each word, reading the texts once from left to right, and that of its root arc.

        ``context`` is the state's number of words.
        """
        size, context = len(self.block.first), 1
        weights, roots = np.empty(size), np.empty(size)
        for start in range(0, size, STEPS):
            places, taken = np.arange(start, min(start + STEPS, size)), []
            arcs = self.arcs(places)
            for pair_arc, pair_failure, word_arc, word_failure, root in zip(*(x.tolist() for x in arcs)):
                if context == 2 and pair_arc != NO_ARC:
                    taken.append(pair_arc)
                    continue
                weight = pair_failure if context == 2 else 0.0
                if word_arc != NO_ARC:
                    taken.append(weight + word_arc)
                    context = 2
                else:
                    taken.append(weight + word_failure + root)
                    context = 1
            weights[places], roots[places] = taken, arcs[-1]
        return weights, roots


def _score(exchange: Exchange, strength: float):
    def run(docs: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(docs.column("text"), exchange.shifts[-1])
        counts, (tokens, *_), (distinct, *_) = exchange.read(answers)
        weights, roots = BackoffAutomaton(block, counts, tokens, distinct, strength).run()
        begin = block.ends[:-1]
        return pa.table(
            {
                "doc_id": docs.column("doc_id"),
                "train": docs.column("train"),
                "n_tokens": np.diff(block.ends),
                "n_known": np.add.reduceat((counts[0] > 0)[block.at[0]].astype(np.int64), begin),
                "train_tokens": np.full(len(docs), tokens),
                "base_score": np.add.reduceat(roots, begin),
                "score": np.add.reduceat(weights, begin),
            }
        )

    return run


def score_documents(docs: DataFrame, strength: float = 20.0) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, train), scored by a model of its training rows.

    ``score`` is the automaton's log10 probability of the whole text and ``base_score`` that
    of its words without context; both count the end of the text as a token, as ``n_tokens``
    does. ``n_known`` tokens occur in the ``train_tokens`` of the training texts. A null
    text is empty; a null ``train`` means no. An empty table gives no rows, repeated rows are
    scored and learnt from one by one, and other columns are not read. ``strength`` is how
    many observations a state's shorter context weighs against its own.

    A block's texts are held by one task, so the texts are summed first and the number of
    blocks follows their size. Hashes of pairs and triples have ``SPARE_BITS`` bits more than
    it takes to number the corpus's bytes, so that an unseen one is taken for a seen one less
    than once in a million times; words have 64 bits.
    """
    blocks = shares(docs)
    shift = max(0, 64 - SPARE_BITS - (blocks * SHARE_BYTES).bit_length())
    exchange = Exchange(blocks, (0, shift, shift))
    dealt = docs.select(
        F.col("doc_id").cast("bigint"),
        F.col("text").cast("string"),
        F.coalesce("train", F.lit(False)).alias("train"),
        F.pmod(F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), "text")), F.lit(blocks)).alias("block"),
    ).repartition(blocks, "block")
    answers = exchange.totals(dealt.groupBy("block").applyInArrow(_request(exchange), MESSAGE_DDL))
    return (
        dealt.groupBy("block")
        .cogroup(answers.groupBy("node"))
        .applyInArrow(
            _score(exchange, strength),
            "doc_id bigint, train boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
            "base_score double, score double",
        )
    )
