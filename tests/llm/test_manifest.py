"""The Merkle manifest against a plain one, over made-up rows, odd ones included."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import manifest

ROW = "doc_id bigint, lang string, text string, tree string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


def levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest("".join(out[-1][k : k + 8])) for k in range(0, len(out[-1]), 8)])
    return out


def siblings(tree, place):
    for nodes in tree[:-1]:
        first = place // 8 * 8
        yield nodes[first:place], nodes[place + 1 : first + 8]
        place //= 8


def plain_manifest(rows, changed):
    """(doc_id, leaf, subroot, root, root with the row changed) of every row."""
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    for own in groups.values():
        own.sort(key=lambda row: (row[0] is not None, row[0] or 0, leaf(row)))
    trees = {name: levels([leaf(row) for row in groups[name]]) for name in names}
    top = levels([trees[name][-1][0] for name in names])
    for k, name in enumerate(names):
        for place, row in enumerate(groups[name]):
            found = leaf(changed(row))
            for left, right in [*siblings(trees[name], place), *siblings(top, k)]:
                found = digest("".join([*left, found, *right]))
            yield row[0], leaf(row), trees[name][-1][0], top[-1][0], found


@pytest.mark.parametrize("in_block", [1, 2, 4])
def test_manifest_matches_a_plain_one(spark, monkeypatch, in_block):
    monkeypatch.setattr(manifest, "LEVELS", in_block)
    rows = [(i, "en", f"Text {i}", "x") for i in range(600)] + [(i, f"l{i}", "É", None) for i in range(20)]
    rows += [(7, None, None, None), (None, "en", "no id", None), (None, "", "", "x"), rows[3], rows[3], (3, "en", "other", None)]
    table = spark.createDataFrame(rows, ROW).repartition(5)
    text = F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text"))
    got = manifest.prove_rows(table, ["doc_id", "lang", "text"], key="doc_id", group="lang", found={"text": text}).collect()
    expected = plain_manifest(rows, lambda r: (*r[:2], r[2].lower()) if r[0] is not None and r[0] % 3 == 0 and r[2] else r)
    assert sorted((tuple(r)[:4] + (r["found_root"],) for r in got), key=str) == sorted(expected, key=str)
    assert all(manifest.folded(r["leaf"], r["proof"]) == r["root"] for r in got)
    assert {r["found_root"] == r["root"] for r in got} == {True, False}


def test_a_version_copies_only_the_ancestors_of_its_leaf():
    tree = manifest.build([digest(str(k)) for k in range(100)], 3)
    new = manifest.replaced(tree, 3, 9, digest("changed"))
    assert new.digest != tree.digest
    assert new.children[1] is tree.children[1] and new.children[0] is not tree.children[0]
    assert new.children[0].children[0] is tree.children[0].children[0]


def test_a_table_without_rows_or_with_one(spark):
    def proved(rows):
        return manifest.prove_rows(spark.createDataFrame(rows, ROW), ["text"], key="doc_id", group="lang").collect()

    assert proved([]) == []
    [one] = proved([(1, "en", "a", None)])
    assert one["leaf"] == one["subroot"] == one["root"] == one["found_root"] and one["proof"] == ""
