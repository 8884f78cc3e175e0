"""Token ids of texts, and the exact histogram of encoded lengths.

The encoder serves tokenizers that drop white space and never merge across it, such
as BPE vocabularies with word ends. Every distinct word of a batch is encoded once and
its ids are copied to where the word stands, which takes a fraction of the time of
encoding every text.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from tallyhouse.llm.words import Words

WORD_TOKENIZER = "word_bpe_49k.json"
SHARE_BYTES = 16 << 20  # texts that one task holds with all arrays made of them


def read_tokenizer(path: str) -> str:
    """The tokenizer file's text, read once by the driver and sent with the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class Encoder:
    """Encodes batches of texts with the tokenizer described by ``spec`` (its JSON)."""

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        parts = json.loads(spec)
        split = parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        special = [regex.escape(token["content"]) for token in parts["added_tokens"]]
        self.special_in_any_case = regex.compile("|".join(special) or "(?!)", regex.IGNORECASE)
        self.piece_or_gap = regex.compile(f"{split}| ")
        self.odd = regex.compile("|".join([r"[^\S ]", *special]))
        self.bytes_as_text = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._forget()

    def _forget(self) -> None:
        """No pieces but the gap between words, which has no ids."""
        self.known = {" ": 0}
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(2, np.int64)

    def _learn(self, pieces: set[str]) -> None:
        """Adds the ids of pieces not met before."""
        new = list(pieces - self.known.keys())
        if not new:
            return
        [(mapped, _)] = self.bytes_as_text.pre_tokenize_str(" ".join(new))
        tokenize = self.tokenizer.model.tokenize
        ids = [[token.id for token in tokenize(text)] for text in mapped.split("Ġ")]
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        ends = np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids))) + self.ends[-1]
        self.ends = np.concatenate([self.ends, ends])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(ids), np.uint32)])

    def words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All words' ids in order, and the offsets of each word's ids.

        Words with a special token or a white space beyond ASCII are encoded one by one.
        """
        plain, text = np.ones(len(words), bool), " ".join(words)
        if self.odd.search(text):
            plain = np.array([not self.odd.search(word) for word in words])
            text = " ".join(compress(words, plain))
        pieces = self.piece_or_gap.findall(self.tokenizer.normalizer.normalize_str(text))
        if len(self.known) > 1_000_000:  # bounds memory only: ids are made anew
            self._forget()
        self._learn(set(pieces))
        codes = np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))
        ids, ends = gather(self.ids, self.ends, codes)
        ends = np.concatenate([[0], ends[:-1][codes == 0], ends[-1:]])[: plain.sum() + 1]
        if plain.all():
            return ids, ends
        extra = [self.tokenizer.encode(w, add_special_tokens=False).ids for w in compress(words, ~plain)]
        sizes = np.zeros(len(words), np.int64)
        sizes[plain] = np.diff(ends)
        sizes[~plain] = list(map(len, extra))
        places = np.repeat(ends[np.cumsum(plain)[~plain]], sizes[~plain])
        ids = np.insert(ids, places, np.fromiter(chain.from_iterable(extra), np.uint32))
        return ids, np.concatenate([[0], np.cumsum(sizes)])

    def texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and the offsets of each text's ids (null counts as empty)."""
        found = Words(texts)
        # Words differing only in the case of A to Z share a hash, and may share ids as
        # the normalizer of this kind of tokenizer lower-cases them.
        _, first, which = np.unique(found.hashes, return_index=True, return_inverse=True)
        if not len(first):
            return np.zeros(0, np.uint32), found.rows * 0
        words = found.texts(first)
        if self.special_in_any_case.search(" ".join(words)):
            # Special tokens match only as written, so these words are told apart by case.
            cased = [self.special_in_any_case.search(word) is not None for word in words]
            at = np.flatnonzero(np.array(cased)[which])
            written = found.texts(at)
            place = {word: k for k, word in enumerate(dict.fromkeys(written), len(words))}
            which[at] = [place[word] for word in written]
            words += place
        ids, ends = gather(*self.words(words), which)
        return ids, ends[found.rows]


def gather(values: np.ndarray, ends: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``which`` of ``values`` one after another, and their offsets.

    Run i is ``values[ends[i]:ends[i + 1]]``.
    """
    lengths = (ends[1:] - ends[:-1])[which]
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    return values[np.arange(offsets[-1]) + np.repeat(ends[which] - offsets[:-1], lengths)], offsets


def small_batches(docs: DataFrame) -> None:
    """Sends whole texts to Python in batches of fewer rows, which bounds both sides' buffers."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")


def shares(docs: DataFrame) -> int:
    """How many parts the texts are dealt to: of ``SHARE_BYTES`` at most on average.

    ``spark.sql.shuffle.partitions`` is the least, so that small inputs use all tasks.
    """
    size = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")).cast("bigint"))).first()[0] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // SHARE_BYTES))


def slices(batch: pa.RecordBatch, column: str, most: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts hold about ``most`` bytes (one row at least)."""
    lengths = pa.compute.fill_null(pa.compute.binary_length(batch.column(column)), 0)
    part = np.cumsum(lengths.to_numpy(zero_copy_only=False)) // most
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for begin, end in zip(cuts, cuts[1:]):
        if end > begin:
            yield batch.slice(begin, end - begin)


def token_counts(docs: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """One row per document: ``n_tokens``, the length of its encoded text (null: 0)."""
    spec = read_tokenizer(tokenizer_path)
    small_batches(docs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(spec)
        for batch in batches:
            for part in slices(batch, "text"):
                _, ends = encoder.texts(part.column("text"))
                yield pa.RecordBatch.from_arrays([pa.array(np.diff(ends))], ["n_tokens"])

    return docs.select(F.col(text).cast("string").alias("text")).mapInArrow(count, "n_tokens bigint")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """Totals for every context limit, from one row per document with its ``n_tokens``.

    One row per distinct length: ``documents`` and ``tokens`` of exactly that length;
    ``documents_longer``; ``tokens_if_truncated``, all documents' tokens when each is cut
    to that length; ``tokens_if_dropped``, those left when longer documents go; and
    ``quantile``, the share of documents that fit. A limit between two lengths has the
    counts of the lower one. No documents give no rows. The documents are summed by
    length first; only the distinct lengths are ordered.
    """
    exact = lengths.groupBy("n_tokens").agg(F.count("*").alias("documents"))
    exact = exact.withColumn("tokens", F.col("n_tokens") * F.col("documents"))
    longer = Window.orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    both = Window.orderBy(F.desc("n_tokens")).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    above = F.coalesce(F.sum("documents").over(longer), F.lit(0))
    tokens_above = F.coalesce(F.sum("tokens").over(longer), F.lit(0))
    return exact.select(
        "n_tokens",
        "documents",
        "tokens",
        above.alias("documents_longer"),
        (F.sum("tokens").over(both) - tokens_above + above * F.col("n_tokens")).alias("tokens_if_truncated"),
        (F.sum("tokens").over(both) - tokens_above).alias("tokens_if_dropped"),
        (1 - above / F.sum("documents").over(both)).alias("quantile"),
    )


def token_length_histogram(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """The histogram of ``length_histogram`` over the texts of ``docs``."""
    return length_histogram(token_counts(docs, tokenizer_path))


def default_tokenizer() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
