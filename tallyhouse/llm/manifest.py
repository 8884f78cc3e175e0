"""A dataset's manifest: a Merkle tree over its rows, and a proof of every row.

Each group of rows has a tree of its own, and the trees' tops are the leaves of the last
tree. Every ``FAN`` successive nodes are hashed into one. A tree is worked on in aligned
blocks of ``FAN ** LEVELS`` nodes, one task each; the blocks' tops are the nodes of the
next, smaller step, which is dealt to tasks in the same way.

Trees are persistent: a row that has changed makes a new version of its block, which
copies the changed leaf's ancestors and shares every other node. The version goes on from
the block to the root along the block's own path, in the same task, so changed rows never
meet in one place however many there are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.components import cut
from tallyhouse.llm.ordering import numbered

FAN = 8
LEVELS = 4  # of one block
OWN, UP = "*", "/"  # in a proof: the place of the node proved, and the step to the next level

NODE = "tree string, place bigint, size bigint, digest string"
PATH = "tree string, place bigint, top string, above string"


class Node(NamedTuple):
    digest: str
    children: tuple[Node, ...] = ()


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def parent(children: tuple[Node, ...]) -> Node:
    return Node(digest("".join([child.digest for child in children])), children)


def height(size: int) -> int:
    """The levels above ``size`` leaves: a single one is its own tree."""
    levels = 0
    while size > 1:
        size, levels = -(-size // FAN), levels + 1
    return levels


def build(digests: list[str], levels: int) -> Node:
    nodes = [Node(x) for x in digests]
    for _ in range(levels):
        nodes = [parent(tuple(nodes[k : k + FAN])) for k in range(0, len(nodes), FAN)]
    return nodes[0]


def replaced(tree: Node, levels: int, place: int, leaf: str) -> Node:
    """The version of ``tree`` with another leaf at ``place``; only its ancestors are new."""
    if not levels:
        return Node(leaf)
    child, rest = divmod(place, FAN ** (levels - 1))
    new = replaced(tree.children[child], levels - 1, rest, leaf)
    return parent((*tree.children[:child], new, *tree.children[child + 1 :]))


def proofs(tree: Node, above: str = "") -> Iterator[str]:
    """Each leaf's proof, in order: its siblings around ``OWN``, level by level up to the root."""
    if not tree.children:
        yield above
        return
    digests = [child.digest for child in tree.children]
    for k, child in enumerate(tree.children):
        yield from proofs(child, "".join([*digests[:k], OWN, *digests[k + 1 :], UP, above]))


def folded(leaf: str, proof: str) -> str:
    """The root that a leaf and its proof lead to."""
    for level in proof.split(UP)[:-1]:
        leaf = digest(level.replace(OWN, leaf))
    return leaf


def _block(nodes: pa.Table) -> tuple[Node, int, pa.Table]:
    nodes = nodes.sort_by("place")
    levels = min(LEVELS, height(nodes.column("size")[0].as_py()))
    return build(nodes.column("digest").to_pylist(), levels), levels, nodes


def _top(nodes: pa.Table) -> pa.Table:
    tree, _, nodes = _block(nodes)
    wide = FAN**LEVELS
    first = nodes.slice(0, 1).select(["tree", "place", "size"]).to_pylist()[0]
    up = {"tree": first["tree"], "place": first["place"] // wide, "size": -(-first["size"] // wide), "digest": tree.digest}
    return pa.Table.from_pylist([up])


def _paths(nodes: pa.Table, upper: pa.Table) -> pa.Table:
    tree, _, nodes = _block(nodes)
    top, above = (upper.column(name)[0] for name in ("top", "above"))
    return pa.table(
        {
            "tree": nodes.column("tree"),
            "place": nodes.column("place"),
            "top": pa.repeat(top, len(nodes)),
            "above": list(proofs(tree, above.as_py())),
        }
    )


def _versions(nodes: pa.Table, upper: pa.Table) -> pa.Table:
    """Every leaf of a block with its proof and the root of its own version of the tree."""
    tree, levels, nodes = _block(nodes)
    subroot, root, above = (upper.column(name)[0] for name in ("top", "root", "above"))
    whole = folded(tree.digest, above.as_py())
    roots = [
        whole if found == leaf else folded(replaced(tree, levels, place, found).digest, above.as_py())
        for place, (leaf, found) in enumerate(zip(nodes.column("digest").to_pylist(), nodes.column("found").to_pylist()))
    ]
    return pa.table(
        {
            "key": nodes.column("key"),
            "leaf": nodes.column("digest"),
            "subroot": pa.repeat(subroot, len(nodes)),
            "root": pa.repeat(root, len(nodes)),
            "proof": list(proofs(tree, above.as_py())),
            "found_root": roots,
        }
    )


def _in_blocks(nodes: DataFrame):
    return nodes.groupBy("tree", F.expr(f"place div {FAN**LEVELS}"))


def _to_top(nodes: DataFrame, most: int) -> DataFrame:
    """Each node's tree's ``top`` and its path to there, ``above``; no tree has over ``most`` nodes."""
    if most <= 1:
        return nodes.select("tree", "place", F.col("digest").alias("top"), F.lit("").alias("above"))
    tops = cut(_in_blocks(nodes).applyInArrow(_top, NODE))
    upper = _to_top(tops, -(-most // FAN**LEVELS)).groupBy("tree", "place")
    return _in_blocks(nodes).cogroup(upper).applyInArrow(_paths, PATH)


def row_digest(values: list[Column]) -> Column:
    """The SHA-256 of a row: each value as its bytes' number, a colon and its text; a null is ``-``."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def prove_rows(
    rows: DataFrame, columns: list[str], key: str, group: str, found: dict[str, Column] | None = None
) -> DataFrame:
    """One row per row of ``rows``: ``key``, ``leaf``, ``subroot``, ``root``, ``proof`` and ``found_root``.

    A leaf is the ``row_digest`` of ``columns``. Leaves of one ``group`` are ordered by ``key``
    (a whole number; nulls first, equal ones by leaf) and lead to its ``subroot``; the groups
    in bytewise order, a null one first, lead to ``root``. ``found`` has columns as they are
    now where these may differ from ``rows``: ``found_root`` is the root with that row changed
    and no other, so it equals ``root`` exactly where the row is intact. Repeated rows have a
    leaf each. A table without rows gives none. Other columns are not read.
    """
    found = found or {}
    leaves = rows.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        F.col(key).cast("bigint").alias("key"),
        row_digest([F.col(c) for c in columns]).alias("digest"),
        row_digest([found.get(c, F.col(c)) for c in columns]).alias("found"),
    )
    leaves = numbered(leaves, "tree", ["key", "digest"])
    most = leaves.agg(F.max("size")).first()[0] or 0
    wide = FAN**LEVELS
    tops = cut(_in_blocks(leaves).applyInArrow(_top, NODE))
    upper = cut(_to_top(tops, -(-most // wide)))
    trees = numbered(upper.filter("place = 0").select(F.col("tree").alias("name"), F.col("top").alias("digest"), F.lit("").alias("tree")), "tree", ["name"])
    roots = _to_top(trees, trees.count()).select("place", F.col("top").alias("root"), F.col("above").alias("last"))
    roots = trees.join(roots, "place").select(F.col("name").alias("tree"), "root", "last")
    paths = upper.join(roots, "tree").select("tree", "place", "top", "root", F.concat("above", "last").alias("above"))
    return (
        _in_blocks(leaves)
        .cogroup(paths.groupBy("tree", "place"))
        .applyInArrow(
            _versions,
            "key bigint, leaf string, subroot string, root string, proof string, found_root string",
        )
        .withColumnRenamed("key", key)
    )
