"""A trie of conversations by their shared first turns, with totals of every subtree.

Conversations that begin alike share a path from the root, so the trie tells what a cache
of prefixes saves. A node is known by the smallest conversation that runs through it and
by its depth. Whether two prefixes are equal is told by 128 bits of hash, which every turn
adds to; so long conversations can be dealt to several tasks.

Totals of subtrees come from a centroid decomposition of the forest of parent edges. The
centroid of a part is its deepest node with half the part's weight below it. What lies
below it is summed and added to every node on the path from it to the part's top; then the
part falls into pieces of half the weight at most, and the same is done with them. Parts
beyond ``NODES`` are split by joins, all at once in every round; smaller ones by a task.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.components import cut
from tallyhouse.llm.ordering import numbered

NODES = 20_000  # of a part that one task splits
KEY = ["conv_id", "depth"]
PREFIX = ["depth", "a", "b"]
VALUES = ["leaves", "saved"]


def _prefixes(turns: DataFrame) -> DataFrame:
    """Every conversation's prefixes of one turn and more: hashes ``a`` and ``b``, those before, and what is left."""
    text = [F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")]
    said = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("bigint"), "turn", text[0].alias("role"), text[1].alias("text")
    )
    said = said.withColumns(
        {"a": F.xxhash64("role", "text"), "b": F.xxhash64(F.lit(1), "role", "text"), "chars": F.length("text")}
    )
    said = numbered(said, "conv_id", ["turn", "role", "text"], kept=["a", "b", "chars"])
    said = said.withColumns({name: F.xxhash64("place", name) for name in ("a", "b")})
    # Of conversations in several tasks' shares, the hashes of the shares before are added.
    shares = said.groupBy("conv_id", "part").agg(F.bit_xor("a").alias("a0"), F.bit_xor("b").alias("b0"))
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shares = shares.select("conv_id", "part", *(F.bit_xor(x).over(before).alias(x) for x in ("a0", "b0")))
    so_far = Window.partitionBy("conv_id", "part").orderBy("place")
    said = said.withColumns({f"{x}1": F.bit_xor(x).over(so_far) for x in ("a", "b")})
    said = said.join(shares.filter("a0 is not null"), ["conv_id", "part"], "left")
    whole = {x: F.col(f"{x}1").bitwiseXOR(F.coalesce(f"{x}0", F.lit(0))) for x in ("a", "b")}
    return said.select(
        "conv_id",
        (F.col("place") + 1).alias("depth"),
        *(whole[x].alias(x) for x in whole),
        *(whole[x].bitwiseXOR(F.col(x)).alias(f"{x}_before") for x in whole),
        "chars",
        (F.col("size") - F.col("place")).alias("left"),
    )


def _empty_prefixes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Every conversation's prefix without a turn, at the root."""
    ids = turns.groupBy(F.col("conv_id").cast("bigint").alias("conv_id")).agg(F.count("*").alias("turns"))
    if conversations is not None:
        ids = ids.unionByName(conversations.select(F.col("conv_id").cast("bigint"), F.lit(0).cast("bigint").alias("turns")))
    ids = ids.filter("conv_id is not null").groupBy("conv_id").agg(F.sum("turns").alias("turns"))
    zero = F.lit(0).cast("bigint")
    return ids.select(
        "conv_id",
        zero.alias("depth"),
        *(zero.alias(x) for x in ("a", "b", "a_before", "b_before")),
        F.lit(0).alias("chars"),
        (F.col("turns") + 1).alias("left"),
    )


def rolled_up(parents: list[int], values: np.ndarray) -> np.ndarray:
    """Each node's sum of ``values`` over its subtree, by centroid decomposition.

    ``parents`` has the place of each node's parent, which comes first; a top's is -1.
    """
    totals, size, piece = np.zeros_like(values), [0] * len(parents), [0] * len(parents)
    parts = defaultdict(list)
    for node, parent in enumerate(parents):
        piece[node] = node if parent < 0 else piece[parent]
        parts[piece[node]].append(node)
    pending = list(parts.values())
    while pending:
        part = pending.pop()
        top = part[0]
        if len(part) == 1:
            totals[top] += values[top]
            continue
        for node in part:
            size[node] = 1
        for node in reversed(part[1:]):
            size[parents[node]] += size[node]
        centroid = min((node for node in part if 2 * size[node] >= len(part)), key=size.__getitem__)
        pieces, below = defaultdict(list), [centroid]
        for node in part:
            parent = parents[node] if node != top else -1
            if node == centroid:
                piece[node] = -1
            elif parent == centroid:
                piece[node] = node
            else:
                piece[node] = top if parent < 0 else piece[parent]
            if piece[node] >= 0:
                pieces[piece[node]].append(node)
            if piece[node] not in (-1, top):
                below.append(node)
        path = [centroid]
        while path[-1] != top:
            path.append(parents[path[-1]])
        totals[path] += values[below].sum(axis=0)
        pending += pieces.values()
    return totals


def _small_parts(nodes: pa.Table) -> pa.Table:
    nodes = nodes.sort_by("depth")
    keys = list(zip(*(nodes.column(name).to_pylist() for name in KEY)))
    places = {key: place for place, key in enumerate(keys)}
    parts = list(zip(nodes.column("top").to_pylist(), nodes.column("top_depth").to_pylist()))
    parents = [
        -1 if key == part else places[parent, key[1] - 1]
        for key, part, parent in zip(keys, parts, nodes.column("parent_conv_id").to_pylist())
    ]
    totals = rolled_up(parents, np.column_stack([nodes.column(name).to_numpy() for name in VALUES]))
    totals += np.column_stack([nodes.column(f"{name}_below").to_numpy() for name in VALUES])
    return pa.table({**{name: nodes.column(name) for name in KEY}, **dict(zip(VALUES, totals.T))})


def _subtree_totals(nodes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """The sums of ``VALUES`` over every node's subtree: columns of ``KEY`` and ``VALUES``.

    ``nodes`` also has parent_conv_id, ``weight``, the prefixes in its subtree, and the root
    as ``top`` and ``top_depth``, which have to be stored values: Spark turns a join on
    constants into a cross join.
    """
    sums = [f"{name}_below" for name in VALUES]
    zero = F.lit(0).cast("bigint")
    rest = nodes.select(*KEY, "parent_conv_id", "weight", *VALUES, *(zero.alias(x) for x in sums), "top", "top_depth")
    done, paths = [], None
    while True:
        parts = rest.groupBy("top", "top_depth").agg(F.count("*").alias("nodes"), F.max("weight").alias("all"))
        large = cut(parts.filter(F.col("nodes") > NODES))
        if not large.head(1):
            break
        if paths is None:
            paths = cut(_paths(nodes, prefixes))
        inside = rest.join(large, ["top", "top_depth"])
        centroid = F.min_by(F.struct(*KEY), "weight")
        centroids = inside.filter("2 * weight >= all").groupBy("top", "top_depth").agg(centroid.alias("c"))
        centroids = cut(centroids.select("top", "top_depth", F.col("c.conv_id").alias("c"), F.col("c.depth").alias("c_depth")))
        inside = rest.join(centroids, ["top", "top_depth"], "left")
        deeper = F.col("depth") >= F.col("c_depth")
        # A deeper node is below the centroid if its conversation runs through that; a
        # node above is on the path if the centroid's conversation runs through it.
        inside = inside.withColumns(
            {
                "along": F.when(deeper, F.col("conv_id")).otherwise(F.col("c")),
                "at": F.when(deeper, F.col("c_depth")).otherwise(F.col("depth")),
            }
        ).join(paths, ["along", "at"], "left")
        inside = inside.withColumns(
            {
                "below": F.coalesce(deeper & (F.col("node") == F.col("c")), F.lit(False)),
                "above": F.coalesce(~deeper & (F.col("node") == F.col("conv_id")), F.lit(False)),
            }
        )
        inside = cut(inside)
        below = inside.filter("below").groupBy("top", "top_depth")
        below = below.agg(F.max("weight").alias("gone"), *(F.sum(x).alias(f"{x}_here") for x in VALUES))
        inside = inside.join(cut(below), ["top", "top_depth"], "left")
        is_centroid = F.col("below") & (F.col("depth") == F.col("c_depth"))
        on_path = F.col("above") | is_centroid
        inside = inside.withColumns(
            {f"{x}_below": F.col(f"{x}_below") + F.when(on_path, F.col(f"{x}_here")).otherwise(0) for x in VALUES}
            | {"weight": F.col("weight") - F.when(F.col("above"), F.col("gone")).otherwise(0), "is_centroid": is_centroid}
        )
        inside = cut(inside)
        done.append(inside.filter("is_centroid").select(*KEY, *(F.col(f"{x}_below").alias(x) for x in VALUES)))
        rest = inside.filter("not is_centroid").select(
            *rest.columns[:-2],
            F.when(F.col("below"), F.col("next")).otherwise(F.col("top")).alias("top"),
            F.when(F.col("below"), F.col("c_depth") + 1).otherwise(F.col("top_depth")).alias("top_depth"),
        )
    tasks = rest.count() // NODES + int(rest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    task = F.pmod(F.xxhash64("top", "top_depth"), F.lit(tasks))
    totals = rest.groupBy(task).applyInArrow(_small_parts, ", ".join(f"{name} bigint" for name in [*KEY, *VALUES]))
    for centroids in done:
        totals = totals.unionByName(centroids)
    return totals


def _paths(nodes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """The ``node`` at each depth, ``at``, ``along`` the conversations that name a node, and the ``next`` one."""
    named = nodes.select("conv_id").distinct()
    here = prefixes.select("conv_id", *PREFIX).join(named, "conv_id", "left_semi").withColumnRenamed("conv_id", "along")
    here = here.join(nodes.select("conv_id", *PREFIX), PREFIX)
    here = cut(here.select("along", F.col("depth").alias("at"), F.col("conv_id").alias("node")))
    after = here.select("along", (F.col("at") - 1).alias("at"), F.col("node").alias("next"))
    return here.join(after, ["along", "at"], "left")


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Successive members of a node, joined by commas."""
    for batch in batches:
        node, depth, member = (batch.column(name).to_numpy() for name in (*KEY, "member"))
        new = np.flatnonzero((np.diff(node) != 0) | (np.diff(depth) != 0)) + 1
        begin = np.concatenate([[0], new]) if len(node) else new
        ids = [",".join(map(str, part.tolist())) for part in np.split(member, new)] if len(node) else []
        columns = [pa.array(x[begin]) for x in (node, depth, member)] + [pa.array(ids, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, [*KEY, "first", "ids"])


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each node, whose joined members come one after another."""
    last, digest = None, hashlib.sha256()
    for batch in batches:
        out = []
        for *key, ids in zip(*(batch.column(name).to_pylist() for name in (*KEY, "ids"))):
            if key == last:
                digest.update(f",{ids}".encode())
            else:
                if last:
                    out.append((*last, digest.hexdigest()))
                last, digest = key, hashlib.sha256(ids.encode())
        yield _digest_rows(out)
    if last:
        yield _digest_rows([(*last, digest.hexdigest())])


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    columns = [pa.array([row[k] for row in rows], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.string()))]
    return pa.RecordBatch.from_arrays(columns, [*KEY, "ends_sha256"])


def _ends(nodes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """The digest of the ids of the conversations that end at a node, however many."""
    ends = prefixes.filter("left = 1").select(F.col("conv_id").alias("member"), *PREFIX)
    ends = ends.join(nodes.select("conv_id", *PREFIX), PREFIX).select(*KEY, "member")
    ends = ends.repartitionByRange(*KEY, "member").sortWithinPartitions(*KEY, "member")
    joined = ends.mapInArrow(_join_ids, "conv_id bigint, depth bigint, first bigint, ids string")
    joined = joined.repartition(*KEY).sortWithinPartitions(*KEY, "first")
    return joined.mapInArrow(_digest_ids, "conv_id bigint, depth bigint, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    ``conv_id``: the smallest of the ``n_convs`` conversations that begin so; ``depth``: the
    turns so far, 0 at the root; ``parent_conv_id``: the parent's conv_id (root: null);
    ``n_children``; ``n_leaves``: nodes without children in the subtree, itself included;
    ``saved_tokens``: the characters of the subtree's turns that need not be read again;
    ``ends_sha256``: the digest of the ids of the conversations that end here, in order
    and joined by commas.

    Turns are ordered by turn, role and text, nulls first; repeated rows are kept. A null
    role or text is empty, and turns without a conv_id are left out. ``conversations``
    (conv_id) adds those without turns. Without conversations there are no rows. Other
    columns are not read.
    """
    prefixes = cut(_prefixes(turns).unionByName(_empty_prefixes(turns, conversations)))
    nodes = prefixes.groupBy(*PREFIX).agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.sum("left").alias("weight"),
        *(F.max(name).alias(name) for name in ("a_before", "b_before", "chars")),
    )
    nodes = cut(nodes)
    root = nodes.filter("depth = 0").select(F.max("conv_id")).first()[0]
    parents = nodes.select(
        F.col("conv_id").alias("parent_conv_id"),
        (F.col("depth") + 1).alias("depth"),
        F.col("a").alias("a_before"),
        F.col("b").alias("b_before"),
    )
    nodes = nodes.join(parents, ["depth", "a_before", "b_before"], "left")
    children = nodes.filter("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"))
    nodes = nodes.join(children.agg(F.count("*").alias("n_children")), KEY, "left").withColumns(
        {
            "n_children": F.coalesce("n_children", F.lit(0)),
            "leaves": F.when(F.col("n_children") > 0, 0).otherwise(1).cast("bigint"),
            "saved": (F.col("n_convs") - 1) * F.col("chars"),
            "top": F.lit(root).cast("bigint"),
            "top_depth": F.lit(0).cast("bigint"),
        }
    )
    nodes = cut(nodes)
    totals = _subtree_totals(nodes, prefixes)
    return (
        nodes.drop(*VALUES)
        .join(totals, KEY)
        .join(_ends(nodes, prefixes), KEY, "left")
        .select(
            *KEY,
            "parent_conv_id",
            "n_convs",
            "n_children",
            F.col("leaves").alias("n_leaves"),
            F.col("saved").alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
        )
    )
