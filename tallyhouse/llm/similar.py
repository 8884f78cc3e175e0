"""Documents joined by the Jaccard similarity of their word shingles, exactly.

Four steps keep every link and never list a group's pairs:

1. Equal shingle sets are one node from the start, however many documents share them.
2. All shingles are counted over the corpus, and each set's are ordered from rare to
   frequent. Two sets of the wanted similarity share one of their rarest, so a set whose
   rarest shingles stand nowhere else has no partner and goes. The others meet in cells, the
   groups that their shared rare shingles connect.
3. Within a cell a T-occurrence search finds the links: the short inverted lists are
   merged, and the few sets found often enough there are probed in the long lists. Sets
   already connected are not compared again.
4. A cell beyond ``CELL`` is searched in blocks. A few sets that stand in every block
   connect most of a group of near copies; after that, blocks are only paired where they
   hold sets outside the cell's largest group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.components import components, cut
from tallyhouse.llm.exchange import MESSAGE_DDL, Exchange
from tallyhouse.llm.tokens import SHARE_BYTES, gather, shares, slices, small_batches
from tallyhouse.llm.words import mix, shingle_sets

CELL = 5_000_000  # shingles searched together, or with as many more; they take 40 MB
GUIDES = 100  # sets, on average, that stand in every block of a large cell
SPARE_BITS = 12  # of a counted shingle's hash, beyond those that number every byte of the corpus
BROADCAST_ROWS = 2_000_000  # 24 bytes each; more rows are joined by a shuffle


def least_overlap(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """The shingles a set of this size shares at least with any similar set."""
    return -(-size * percent // 100)


def node_of(shingles: np.ndarray) -> int:
    """A set's 64-bit name: equal sets have equal names."""
    total = mix(shingles + np.uint64(len(shingles))).sum(dtype=np.uint64)
    return int(mix(np.array([total]))[0].view(np.int64))


class Block:
    """The shingle sets of one block's texts, and each text's ``names`` and ``lengths`` of them.

    ``shingles`` has all different sets one after another, ``sizes`` long. ``keys`` lists the
    distinct shingles without their lowest ``shift`` bits, and ``at`` where each one stands there.
    """

    def __init__(self, texts: pa.ChunkedArray, words: int, shift: int):
        own = shingle_sets(texts, words)
        self.names = [node_of(s) if len(s) else None for s in own]
        self.lengths = list(map(len, own))
        self.sets = {name: s for name, s in zip(self.names, own) if len(s)}
        self.sizes = np.fromiter(map(len, self.sets.values()), np.int64, len(self.sets))
        self.shingles = np.concatenate([np.zeros(0, np.uint64), *self.sets.values()])
        self.keys, self.at = np.unique(self.shingles >> np.uint64(shift) << np.uint64(shift), return_inverse=True)

    def rarest(self, totals: np.ndarray, percent: int) -> pa.Array:
        """For each text its set's rarest shingles, as many as a similar set can't lack all, if they stand elsewhere too.

        ``totals`` has the sets that hold each of ``keys``. Any order of shingles will do that is
        the same for all sets. Of texts with equal sets, the first has the list.
        """
        often = totals[self.at]
        owner = np.repeat(np.arange(len(self.sizes)), self.sizes)
        wanted = self.sizes - least_overlap(self.sizes, percent) + 1
        alone = np.bincount(owner[often <= 1], minlength=len(self.sizes))
        left = np.flatnonzero((often > 1) & (alone < wanted)[owner])
        left = left[np.lexsort((self.shingles[left], often[left], owner[left]))]
        own = np.bincount(owner[left], minlength=len(self.sizes))
        rank = np.arange(len(left)) - np.repeat(np.cumsum(own) - own, own)
        left = left[rank < (wanted - alone)[owner[left]]]
        found = dict(zip(self.sets, np.bincount(owner[left], minlength=len(self.sizes)).tolist()))
        ends = np.cumsum([0, *(found.pop(name, 0) for name in self.names)])
        return pa.LargeListArray.from_arrays(ends, self.keys[self.at[left]].view(np.int64)).cast(pa.list_(pa.int64()))


def _signatures(texts: DataFrame, percent: int, words: int) -> DataFrame:
    """Each document's set: its name ``node``, ``n_shingles``, and as ``keys`` its rarest shingles that others share."""
    blocks = shares(texts)
    shift = max(0, 64 - SPARE_BITS - (blocks * SHARE_BYTES).bit_length())
    exchange = Exchange(blocks, (shift,))
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block")
    dealt = texts.select("doc_id", "text", block).repartition(blocks, "block")

    def count(key: tuple[pa.Scalar, ...], docs: pa.Table) -> pa.Table:
        own = Block(docs.column("text"), words, shift)
        return exchange.send(key[0].as_py(), 0, [own.keys], [np.bincount(own.at, minlength=len(own.keys))])

    def choose(docs: pa.Table, answers: pa.Table) -> pa.Table:
        (totals,), _, _ = exchange.read(answers)
        own = Block(docs.column("text"), words, shift)
        columns = [pa.array(own.names, pa.int64()), pa.array(own.lengths, pa.int64()), own.rarest(totals, percent)]
        return pa.table([docs.column("doc_id"), *columns], ["doc_id", "node", "n_shingles", "keys"])

    answers = exchange.totals(dealt.groupBy("block").applyInArrow(count, MESSAGE_DDL))
    both = dealt.groupBy("block").cogroup(answers.groupBy("node"))
    return both.applyInArrow(choose, "doc_id bigint, node bigint, n_shingles bigint, keys array<bigint>")


def _full_sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = shingle_sets(part.column("text"), words)
                nodes = [node_of(s) if len(s) else None for s in sets]
                columns = [part.column("doc_id"), pa.array(nodes, pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["rep", "node", "shingles"])

    return run


def search(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Each set's group: the first set (by position) that a chain of links leads to.

    Sets are taken from small to large, and each looks for links among those before it.
    """
    if not sets:
        return np.zeros(0, np.int64)
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    order = np.argsort(sizes, kind="stable")
    sets, sizes = [sets[i] for i in order], sizes[order]
    owners = np.repeat(np.arange(len(sets)), sizes)
    _, lists, lengths = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    postings = owners[np.argsort(lists, kind="stable")]
    ends = np.concatenate([[0], np.cumsum(lengths)])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    group, members = np.arange(len(sets)), {i: [i] for i in range(len(sets))}
    for q, (size, least) in enumerate(zip(sizes.tolist(), least_overlap(sizes, percent).tolist())):
        own = lists[starts[q] : starts[q + 1]]
        own = own[lengths[own] > 1]
        if len(own) < least:
            continue
        own = own[np.argsort(lengths[own], kind="stable")]
        long = least - 1 - (least - 1) // 8  # so a few occurrences in the short lists are asked for
        merged, _ = gather(postings, ends, own[: len(own) - long])
        merged = merged[merged < q]
        found, times = np.unique(merged, return_counts=True)
        found = found[(times >= least - long) & (sizes[found] * 100 >= percent * size)]
        while len(found := found[group[found] != group[q]]):
            other, found = int(found[0]), found[1:]
            places = np.searchsorted(sets[other], sets[q])
            places[places == len(sets[other])] = 0
            both = int((sets[other][places] == sets[q]).sum())
            if 100 * both >= percent * (size + int(sizes[other]) - both):
                small, large = sorted((int(group[q]), int(group[other])), key=lambda g: len(members[g]))
                group[members[small]] = large
                members[large] += members.pop(small)
    first = np.full(len(sets), len(sets))
    np.minimum.at(first, group, order)
    out = np.empty(len(sets), np.int64)
    out[order] = first[group]
    return out


def _links(texts: DataFrame, tasks: DataFrame, percent: int, words: int) -> DataFrame:
    """Links (a, b) that connect what is similar among the sets of each task.

    ``tasks`` has a set's ``node``, the document ``rep`` that has it, and a task's name: task, i, j.
    """
    tasks = cut(tasks)
    sets = texts.mapInArrow(_full_sets(words), "rep bigint, node bigint, shingles binary")
    same = (sets["node"] == tasks["node"]) & sets["rep"].eqNullSafe(tasks["rep"])
    wanted = F.broadcast(tasks) if tasks.count() <= BROADCAST_ROWS else tasks

    def find(cell: pa.Table) -> pa.Table:
        nodes, first = np.unique(cell.column("node").to_numpy(), return_index=True)
        shingles = cell.column("shingles").take(pa.array(first)).to_pylist()
        groups = search([np.frombuffer(s, np.uint64) for s in shingles], percent)
        linked = groups != np.arange(len(groups))
        return pa.table({"a": nodes[linked], "b": nodes[groups[linked]]})

    found = sets.join(wanted, same).select("task", "i", "j", sets["node"], "shingles")
    return cut(found.groupBy("task", "i", "j").applyInArrow(find, "a bigint, b bigint"))


def _blocks(shingles: str) -> Column:
    return F.ceil(F.col(shingles) / CELL)


def _first_tasks(placed: DataFrame, shared: int) -> DataFrame:
    """Small cells whole, ``shared`` tasks for all of them; large ones by block, each with the guides."""
    none = F.lit(-1).cast("bigint")
    small = placed.filter(_blocks("all") <= 1).select(
        "node", "rep", F.pmod("cell", F.lit(shared)).alias("task"), none.alias("i"), none.alias("j")
    )
    every = F.sequence(F.lit(0).cast("bigint"), _blocks("all") - 1)
    guide = F.pmod(F.xxhash64("node", F.lit("guide")), F.col("sets")) < GUIDES
    own = F.array(F.pmod(F.xxhash64("node"), _blocks("all")))
    large = placed.filter(_blocks("all") > 1)
    return small.unionByName(
        large.select("node", "rep", F.col("cell").alias("task"), F.explode(F.when(guide, every).otherwise(own)).alias("i"), none.alias("j"))
    )


def _second_tasks(large: DataFrame, links: DataFrame) -> DataFrame:
    """Every two blocks of a large cell, unless both are of its largest group so far."""
    groups = components(links).withColumnRenamed("root", "group")
    large = large.drop("all").join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    sizes = large.groupBy("cell", "group").agg(F.sum("size").alias("size"))
    sizes = sizes.groupBy("cell").agg(F.max(F.struct("size", "group")).alias("main"), F.sum("size").alias("all"))
    sizes = sizes.select(
        "cell",
        F.col("main.group").alias("main"),
        _blocks("main.size").alias("mains"),
        F.ceil((F.col("all") - F.col("main.size")) / CELL).alias("others"),
    )
    large = large.join(sizes.filter("others > 0"), "cell")
    is_main, number = F.col("group") == F.col("main"), F.xxhash64("node")
    block = F.when(is_main, F.col("others") + F.pmod(number, F.col("mains"))).otherwise(F.pmod(number, F.col("others")))
    last = F.col("others") - 1 + F.when(is_main, 0).otherwise(F.col("mains"))
    paired = large.select(
        "node", "rep", "cell", block.alias("block"), F.explode(F.sequence(F.lit(0).cast("bigint"), last)).alias("other")
    )
    return paired.select(
        "node", "rep", F.col("cell").alias("task"), F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")
    )


def similar_documents(docs: DataFrame, percent: int = 80, words: int = 5) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): its shingle count and its component.

    Two documents link when 100 * shared shingles >= ``percent`` * all their shingles.
    ``component_id`` is the smallest doc_id that links lead to. A text without words has no
    shingles and its own doc_id; a null doc_id names no component. Other columns of
    ``docs`` are not read.
    """
    small_batches(docs)
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    signed = cut(_signatures(texts, percent, words))
    classes = signed.filter("node is not null").groupBy("node")
    classes = classes.agg(F.min("doc_id").alias("rep"), F.max("n_shingles").alias("size"))

    met = signed.select("node", F.explode("keys").alias("key"))
    hubs = met.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("last")).filter("hub <> last")
    cells = components(met.join(hubs, "key").select(F.col("node").alias("a"), F.col("hub").alias("b")))
    cells = cells.withColumnRenamed("root", "cell").join(classes, "node")
    sizes = cells.groupBy("cell").agg(F.count("*").alias("sets"), F.sum("size").alias("all"))
    placed = cut(cells.join(sizes, "cell"))

    links = _links(texts, _first_tasks(placed, 8 * shares(texts)), percent, words)
    large = placed.filter(_blocks("all") > 1)
    if large.head(1):
        links = links.unionByName(_links(texts, _second_tasks(large, links), percent, words))
    groups = components(links)
    named = groups.join(classes, "node")
    least = named.groupBy("root").agg(F.min("rep").alias("component_id"))
    linked = named.join(least, "root").select("node", "component_id")
    component = classes.join(linked, "node", "left").select(
        "node", F.coalesce("component_id", "rep").alias("component_id")
    )
    return signed.join(component, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
