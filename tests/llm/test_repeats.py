"""Repeated passages against a search of every window, over made-up texts, odd ones included."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm import repeats

DOC = "doc_id bigint, text string, kept string"


def plain_cut(texts, length):
    """What is left of each text, and the spans cut out."""
    data = [(text or "").encode() for text in texts]
    seen = Counter(own[at : at + length] for own in data for at in range(len(own) - length + 1))
    for own in data:
        gone = np.zeros(len(own), bool)
        for at in range(len(own) - length + 1):
            if seen[own[at : at + length]] > 1:
                gone[at : at + length] = True
        edges = np.flatnonzero(np.diff(np.concatenate([[0], gone, [0]]))).tolist()
        yield np.frombuffer(own, np.uint8)[~gone].tobytes(), list(zip(edges[::2], edges[1::2]))


def made_up_texts():
    rng = random.Random(4)
    texts = ["".join(rng.choices("abcde é", k=rng.randint(1, 400))) for _ in range(60)]
    shared = "".join(rng.choices("xyz ", k=90))
    texts += [f"{a[:50]}{shared[:cut]}{b[:70]}" for a, b, cut in zip(texts, texts[1:], range(30, 91, 2))]
    changed = [text[:100] + "#" + text[101:] for text in texts[:20]]
    return [*texts, *changed, texts[0], texts[0], "ab" * 700, "w" * 3000, None, "", "short"]


@pytest.mark.parametrize("contexts, shard", [(1000, 256 << 10), (1000, 500), (2, 500)])
def test_repeats_match_a_search_of_every_window(spark, monkeypatch, contexts, shard):
    for name, value in {"GRAM": 12, "CONTEXTS": contexts, "SHARD": shard, "CHUNK": 997}.items():
        monkeypatch.setattr(repeats, name, value)
    texts = made_up_texts()
    rows = [(None if i % 40 == 39 else i // 2, text, "own") for i, text in enumerate(texts)]
    rows += [rows[7], rows[7]]
    texts += [texts[7], texts[7]]
    got = repeats.cut_repeats(spark.createDataFrame(rows, DOC).repartition(4), length=40)
    assert got.columns == ["doc_id", "text", "repeats", "kept"]
    found = [(r["doc_id"], r["text"], bytes(r["kept"]), [tuple(x) for x in r["repeats"]]) for r in got.collect()]
    expected = [(row[0], row[1], *cut) for row, cut in zip(rows, plain_cut(texts, 40))]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_merged_orders_share_the_prefixes_of_one_sorted_order():
    """Letters of one byte: the order can be checked against sorted suffixes."""
    rng = random.Random(1)
    texts = ["".join(rng.choices("ab", k=rng.randint(4, 30))).encode() for _ in range(40)]
    cuts = [0, 7, 8, 30, 40]
    shards = [repeats.Shard(texts[a:b], 1) for a, b in zip(cuts, cuts[1:])]
    row, common = repeats.merged(shards, 5)
    text = np.concatenate([shard.text + first for shard, first in zip(shards, cuts)])[row]
    offset = np.concatenate([shard.offset for shard in shards])[row]
    starts = [texts[t][o : o + 5] for t, o in zip(text, offset)]
    assert sorted(zip(text.tolist(), offset.tolist())) == [(t, o) for t, own in enumerate(texts) for o in range(len(own) + 1)]
    groups = np.cumsum(common < 5)
    alike = {}
    for group, start in zip(groups.tolist(), starts):
        alike.setdefault(group, []).append(start)
    assert all(len(set(own)) == 1 for own in alike.values())
    assert Counter(start for start in starts if len(start) == 5) == Counter(
        {own[0]: len(own) for own in alike.values() if len(own[0]) == 5}
    )


def test_no_documents_have_no_repeats(spark):
    assert repeats.cut_repeats(spark.createDataFrame([], DOC)).collect() == []
