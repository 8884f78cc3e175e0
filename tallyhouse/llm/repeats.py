"""Passages that stand in the corpus more than once, found and cut out to the byte.

A window is a string of ``length`` bytes; every byte of a window that also starts elsewhere
goes. Windows that can have an equal are found first, then compared by merged suffix orders:

1. The landmark of a window is the string of ``GRAM`` bytes in it with the lowest hash, so
   equal windows have equal landmarks. Successive windows with one landmark and all bytes
   that they cover make a context. Contexts whose landmark stands nowhere else are done,
   and so are those that stand elsewhere as a whole.
2. The other contexts meet by landmark, each different one once. They are dealt to shards,
   and every shard gets its suffix order and Burrows-Wheeler transform. The letters of
   the transform are wide, ``length / LETTERS`` bytes each, so ``LETTERS`` of them are a window.
3. The shards' transforms are merged by refining their interleave: each round makes it
   right for one more letter, and shows where common prefixes end. After ``LETTERS`` rounds
   successive suffixes without a break between them start with the same window.

A landmark with more than ``CONTEXTS`` different contexts would make one task grow with the
corpus. Its windows are dealt to tasks one by one, by their own hashes, and counted there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.components import cut
from tallyhouse.llm.tokens import slices, small_batches
from tallyhouse.llm.words import mix, text_bytes

GRAM = 100
LETTERS = 4
CONTEXTS = 1000
SHARD = 256 << 10  # bytes of the contexts in one shard
SHARDS = 8  # merged at once
BUCKET = 8 << 20  # bytes of the contexts that one task gets, on average
CHUNK = 1 << 21  # windows looked at together
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_CODES = mix(np.arange(1, 257, dtype=np.uint64))

RUNS = "id bigint, name bigint, start bigint, windows bigint, landmark bigint, context bigint"
SENT = "landmark bigint, context bigint, bytes binary, at bigint, window bigint"
FOUND = "landmark bigint, context bigint, first bigint, last bigint"


class Hashes:
    """Hashes of any substrings of ``data``, from running sums."""

    def __init__(self, data: np.ndarray):
        powers = np.full((2, len(data) + 1), [[_BASE], [pow(_BASE, -1, 1 << 64)]], np.uint64)
        powers[:, 0] = 1
        np.cumprod(powers, axis=1, out=powers)
        self.inverse, self.sums = powers[1], np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[data] * powers[0, :-1], out=self.sums[1:])

    def between(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[begin]) * self.inverse[begin] + (end - begin).astype(np.uint64))

    def grams(self, size: int) -> np.ndarray:
        count = max(0, len(self.sums) - size)
        return mix((self.sums[size:] - self.sums[:count]) * self.inverse[:count] + np.uint64(size))


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest of every ``width`` successive values."""
    count = len(values) - width + 1
    rows = np.append(values, np.full(-len(values) % width, np.iinfo(values.dtype).max, values.dtype)).reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()[width - 1 :]
    back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:count], ahead[:count])


def contexts(data: np.ndarray, ends: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Start, number of windows, landmark and hash of the contexts of texts that end at ``ends``."""
    places = np.uint64((1 << 22) - 1)
    for at in range(0, len(data) - length + 1, CHUNK):
        part = data[at : at + CHUNK + length - 1]
        hashes = Hashes(part)
        grams = hashes.grams(GRAM)
        order = grams & ~places | np.arange(len(grams), dtype=np.uint64)  # of equal ones, the first
        landmark = (lowest(order, length - GRAM + 1) & places).astype(np.int64)
        begin = np.arange(len(landmark))
        end = ends[np.searchsorted(ends, begin + at, "right")]
        begin = begin[begin + at + length <= end]
        if not len(begin):
            continue
        new = np.ones(len(begin), bool)
        new[1:] = (np.diff(landmark[begin]) != 0) | (np.diff(begin) != 1)
        first = np.flatnonzero(new)
        windows = np.diff(first, append=len(begin))
        begin = begin[first]
        yield begin + at, windows, grams[landmark[begin]], hashes.between(begin, begin + windows + length - 1)


def _find_contexts(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                data, offsets = text_bytes(part.column("text"))
                for start, windows, landmark, context in contexts(data, offsets[1:], length):
                    text = np.searchsorted(offsets, start, "right") - 1
                    own = [part.column(name).take(pa.array(text)) for name in ("id", "name")]
                    found = [start - offsets[text], windows, landmark.view(np.int64), context.view(np.int64)]
                    names = [column.split()[0] for column in RUNS.split(", ")]
                    yield pa.RecordBatch.from_arrays([*own, *map(pa.array, found)], names)

    return run


def _send_contexts(length: int):
    """The bytes of the wanted contexts, or, where these are too many, the hash of every window."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                out = []
                for text, wanted in zip(part.column("text"), part.column("wanted").to_pylist()):
                    data = np.frombuffer(text.as_buffer(), np.uint8)
                    for own in wanted:
                        covered = data[own["start"] : own["start"] + own["windows"] + length - 1]
                        name = (own["landmark"], own["context"])
                        if own["alone"]:
                            windows = Hashes(covered).grams(length).view(np.int64).tolist()
                            out += [(*name, None, at, window) for at, window in enumerate(windows)]
                        else:
                            out.append((*name, covered.tobytes(), None, None))
                kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
                columns = [pa.array(column, kind) for column, kind in zip(zip(*out), kinds)] if out else []
                if columns:
                    yield pa.RecordBatch.from_arrays(columns, [column.split()[0] for column in SENT.split(", ")])

    return run


class Shard:
    """The suffix order of some contexts in wide letters, and the letter before each suffix.

    Letters that follow one another stand ``width`` bytes apart, so a context holds as many
    sequences of letters side by side. Each ends with a mark of its own, lower than all letters;
    the marks come first in the order.
    """

    def __init__(self, texts: list[bytes], width: int):
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        starts = np.cumsum(sizes) - sizes
        grams = Hashes(np.frombuffer(b"".join(texts), np.uint8)).grams(width)
        # A place for every letter, and after the last ones a place for each sequence's end.
        text = np.repeat(np.arange(len(texts)), sizes + 1)
        offset = np.arange(len(text)) - np.repeat(starts + np.arange(len(texts)), sizes + 1)
        is_letter = offset <= sizes[text] - width
        letter = np.zeros(len(text), np.uint64)
        letter[is_letter] = grams[(starts[text] + offset)[is_letter]]
        marks = len(text) - int(is_letter.sum())
        rank = np.empty(len(text), np.int64)
        rank[~is_letter] = np.arange(marks)
        rank[is_letter] = np.unique(letter[is_letter], return_inverse=True)[1] + marks
        step, longest = 1, int(sizes.max()) // width + 1
        while step < longest:  # ranks by one, two, four and more letters
            after = np.minimum(np.arange(len(text)) + step * width, len(text) - 1)
            inside = is_letter & (offset + step * width <= sizes[text])
            rank = np.unique(rank * (len(text) + 1) + np.where(inside, rank[after] + 1, 0), return_inverse=True)[1]
            step *= 2
        order = np.argsort(rank)
        self.text, self.offset, self.marks = text[order], offset[order], marks
        self.has_before = self.offset >= width
        self.before = letter[np.maximum(order - width, 0)]


def merged(shards: list[Shard], letters: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows of all shards in one suffix order, and the letters each shares with the one before.

    Rows count through the shards. No more than ``letters`` are told apart. ``source`` says
    only from which shard each row comes; as every shard is in order, that tells the rows.
    """
    sizes = [len(shard.text) for shard in shards]
    before, has_before = (np.concatenate([getattr(s, name) for s in shards]) for name in ("before", "has_before"))
    marks = np.repeat(np.arange(len(shards), dtype=np.int16), [shard.marks for shard in shards])
    source = np.repeat(np.arange(len(shards), dtype=np.int16), sizes)
    common = np.full(len(source), letters)
    common[:1] = 0
    starts = np.zeros(len(source), np.int64)  # the group of suffixes that are equal so far
    for known in range(letters):
        row = _rows(source)
        last = np.flatnonzero(has_before[row])
        letter = before[row[last]]
        order = np.argsort(letter, kind="stable")
        last, letter = last[order], letter[order]
        source = np.concatenate([marks, source[last]])
        breaks = np.ones(len(source), bool)
        breaks[len(marks) + 1 :] = (letter[1:] != letter[:-1]) | (np.diff(starts[last]) != 0)
        common[breaks & (common == letters)] = known
        starts = np.cumsum(breaks)
    return _rows(source), common


def _rows(source: np.ndarray) -> np.ndarray:
    row = np.empty(len(source), np.int64)
    row[np.argsort(source, kind="stable")] = np.arange(len(source))
    return row


def repeated_windows(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and offset of every window that stands in ``texts`` more than once, in order."""
    ends = np.cumsum([len(text) for text in texts])
    size = max(SHARD, -(-int(ends[-1]) // SHARDS))
    cuts = np.unique(np.concatenate([[0], np.searchsorted(ends, np.arange(size, ends[-1], size)), [len(texts)]]))
    shards = [Shard(texts[a:b], length // LETTERS) for a, b in zip(cuts, cuts[1:])]
    row, common = merged(shards, LETTERS)
    same = common == LETTERS
    row = row[same | np.append(same[1:], False)]
    text = np.concatenate([shard.text + first for shard, first in zip(shards, cuts)])[row]
    offset = np.concatenate([shard.offset for shard in shards])[row]
    order = np.lexsort((offset, text))
    return text[order], offset[order]


def _compare(length: int):
    def run(sent: pa.Table) -> pa.Table:
        sent = sent.sort_by([("landmark", "ascending"), ("context", "ascending")])
        landmark = sent.column("landmark").to_numpy()
        sizes = pa.compute.binary_length(sent.column("bytes")).to_numpy().astype(np.int64)
        # Only contexts of one landmark can be alike, so some landmarks at a time are enough.
        new = np.flatnonzero(np.diff(landmark)) + 1
        share = (np.cumsum(sizes) // (SHARD * SHARDS))[new]
        cuts = [0, *new[np.flatnonzero(np.diff(share, prepend=0))].tolist(), len(landmark)]
        found = []
        for a, b in zip(cuts, cuts[1:]):
            if a < b:
                text, offset = repeated_windows(sent.column("bytes")[a:b].to_pylist(), length)
                first = np.ones(len(text), bool)
                first[1:] = (np.diff(text) != 0) | (np.diff(offset) != 1)
                last = np.append(first[1:], True)[: len(text)]
                found.append(np.column_stack([text[first] + a, offset[first], offset[last]]))
        which, first, last = np.concatenate(found).T
        own = sent.select(["landmark", "context"]).take(pa.array(which))
        return own.append_column("first", pa.array(first)).append_column("last", pa.array(last))

    return run


def _cut_out(text: bytes, spans: np.ndarray) -> tuple[bytes, list[dict[str, int]]]:
    """What is left of ``text`` without ``spans`` (begin, end), and the spans merged."""
    spans = spans[np.argsort(spans[:, 0])]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.append(True, spans[1:, 0] > reach[:-1])
    begin, end = spans[new, 0].tolist(), reach[np.append(new[1:], True)].tolist()
    kept = b"".join([text[a:b] for a, b in zip([0, *end], [*begin, len(text)])])
    return kept, [{"start": a, "end": b} for a, b in zip(begin, end)]


def _without(texts: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    kind = pa.struct([("kept", pa.binary()), ("repeats", pa.list_(span))])
    for text, spans in texts:
        out = []
        for one, own in zip(text, spans):
            if not own.is_valid:
                out.append(None)
                continue
            edges = np.column_stack([own.values.field(k).to_numpy(zero_copy_only=False) for k in range(2)])
            out.append(dict(zip(("kept", "repeats"), _cut_out(one.as_buffer().to_pybytes(), edges))))
        yield pa.array(out, kind)


def _repeated_contexts(texts: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """First and last window of what is repeated in the contexts of ``runs``."""
    seen = runs.groupBy("landmark", "context").agg(
        F.count("*").alias("times"), F.min(F.struct("id", "name", "start", "windows")).alias("one")
    )
    seen = cut(seen)
    whole = seen.filter("times > 1").select(
        "landmark", "context", F.lit(0).cast("bigint").alias("first"), (F.col("one.windows") - 1).alias("last")
    )
    open_ones = seen.groupBy("landmark").agg(F.count("*").alias("kinds"), F.min("times").alias("least"))
    open_ones = open_ones.filter("kinds > 1 and least = 1").select("landmark", (F.col("kinds") > CONTEXTS).alias("alone"))
    open_ones = cut(open_ones)  # a join with a written table can split a frequent landmark
    asked = seen.join(open_ones, "landmark").select("one.*", "landmark", "context", "alone")
    wanted = asked.groupBy("id", "name").agg(
        F.collect_list(F.struct("start", "windows", "landmark", "context", "alone")).alias("wanted")
    )
    one_each = texts.groupBy("id", "name").agg(F.first("text").alias("text"))
    sent = cut(one_each.join(wanted, ["id", "name"]).select("text", "wanted").mapInArrow(_send_contexts(length), SENT))

    size = sent.agg(F.sum(F.octet_length("bytes").cast("bigint"))).first()[0] or 0
    buckets = max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // BUCKET))
    together = sent.filter("bytes is not null").select("landmark", "context", "bytes")
    together = together.groupBy(F.pmod("landmark", F.lit(buckets))).applyInArrow(_compare(length), FOUND)

    alone = sent.filter("window is not null").select("landmark", "context", "at", "window")
    equal = alone.groupBy("landmark", "window").agg(F.count("*").alias("times")).filter("times > 1")
    alone = alone.join(cut(equal), ["landmark", "window"]).select("landmark", "context", F.col("at").alias("first"), F.col("at").alias("last"))
    return whole.unionByName(together).unionByName(alone)


def cut_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """All rows and columns of ``docs`` (doc_id, text), with ``repeats`` and ``kept``.

    ``repeats`` are the parts of the text's UTF-8 bytes, from ``start`` to before ``end``, that
    are covered by strings of ``length`` bytes which also start anywhere else in ``docs``, in
    the same text too; ``kept`` is the rest, as bytes. ``length`` is at least ``GRAM`` and
    can be divided by ``LETTERS``. Rows are texts of their own even where ids are missing or
    repeated. A null text is empty. ``repeats`` and ``kept`` replace columns of those names.
    """
    small_batches(docs)
    docs = docs.drop("repeats", "kept")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    keys = {
        "id": F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0)),
        "name": F.xxhash64(F.isnull("doc_id"), text),
    }
    texts = docs.select(*(keys[name].alias(name) for name in keys), text.alias("text")).filter(F.octet_length("text") >= length)
    runs = cut(texts.mapInArrow(_find_contexts(length), RUNS))
    often = runs.groupBy("landmark").agg(F.count("*").alias("times")).filter("times > 1").select("landmark")
    runs = cut(runs.join(cut(often), "landmark"))
    found = runs.join(_repeated_contexts(texts, runs, length), ["landmark", "context"])
    spans = found.groupBy(F.col("id").alias("of"), F.col("name").alias("named")).agg(
        F.collect_set(
            F.struct((F.col("start") + F.col("first")).alias("begin"), (F.col("start") + F.col("last") + length).alias("end"))
        ).alias("spans")
    )
    joined = docs.join(spans, (keys["id"] == F.col("of")) & (keys["name"] == F.col("named")), "left")
    without = F.arrow_udf(_without, "struct<kept: binary, repeats: array<struct<start: bigint, end: bigint>>>")
    left = joined.withColumn("left", without(F.when(F.isnotnull("spans"), text), F.col("spans")))
    none = F.array().cast("array<struct<start: bigint, end: bigint>>")
    return left.select(
        *docs.columns,
        F.coalesce("left.repeats", none).alias("repeats"),
        F.coalesce("left.kept", text.cast("binary")).alias("kept"),
    )
