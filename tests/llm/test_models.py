"""Toxicity, extraction, decontamination and neighbours on odd input and against brute force.

Texts, insults, pages and items are made up for the tests.
"""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import decontamination, extraction, neighbours, toxicity
from tallyhouse.llm.words import Words

ORDINARY = ["a b c", "b a c", "c a b a", "a c b", "b c a d"]
TOXIC = ["a x b", "b x c", "c x a", "d x x b"]


def plain_ratios(text, discount):
    """The same formula over sets of strings instead of hashes."""
    contexts = [defaultdict(lambda: (set(), set())) for _ in range(3)]
    for toxic, texts in enumerate((ORDINARY, TOXIC)):
        for own in texts:
            words = ["", "", *own.split()]
            for u, v, w in zip(words, words[1:], words[2:]):
                contexts[0][w][toxic].add(v)
                contexts[1][v, w][toxic].add((u, v, w))
                contexts[2][v][toxic].add((u, v, w))
    # Expressions that few contexts have in both classes together are not known by name.
    word, pair, before = ({k: [len(x) for x in c] for k, c in own.items()} for own in contexts)
    totals = [sum(c[k] for c in word.values()) for k in (0, 1)]
    word, pair, before = ({k: c for k, c in own.items() if sum(c) > discount} for own in (word, pair, before))
    share = [t / sum(totals) for t in totals]
    freed = [1 - sum(max(c[k] - discount, 0) for c in word.values()) / totals[k] for k in (0, 1)]
    out, last = [], ""
    for w in text.split():
        if w in word:
            shared = sum(word[w]) / sum(totals)
            likely = [max(word[w][k] - discount, 0) / totals[k] + freed[k] * shared for k in (0, 1)]
        else:
            shared, likely = 1 / sum(totals), freed
        lean = [p / (likely[0] * share[0] + likely[1] * share[1]) for p in likely]

        def level(count):
            """The pair's own part after the last word, and what is left to the part below."""
            total = max(count(before[last]), 1) if last in before else 1
            kept = sum(max(count(c) - discount, 0) for (v, _), c in pair.items() if v == last) / total
            return (max(count(pair[last, w]) - discount, 0) / total if (last, w) in pair else 0), 1 - kept

        own, rest = level(sum)
        both = own + rest * shared
        odds = [own + rest * both * lean[k] for k, (own, rest) in enumerate(level(lambda c, k=k: c[k]) for k in (0, 1))]
        out.append(math.log(odds[1] / odds[0]))
        last = w
    return out


def trained(discount, monkeypatch):
    monkeypatch.setattr(toxicity, "DISCOUNT", discount)
    batch = pa.RecordBatch.from_pydict({"text": ORDINARY + TOXIC, "label": [0] * len(ORDINARY) + [1] * len(TOXIC)})
    packed = pa.Table.from_batches(list(toxicity._contexts([batch])))
    buckets = set(packed.column("bucket").to_pylist())
    rows = pa.concat_tables(toxicity._count(packed.filter(pa.compute.equal(packed.column("bucket"), b))) for b in buckets)
    counts = np.column_stack([rows.column(c).to_numpy() for c in ("ordinary", "toxic")])
    kinds, known = rows.column("kind").to_numpy(), rows.column("key").is_valid().to_numpy()
    keys = rows.column("key").fill_null(0).to_numpy().view(np.uint64)
    firsts = rows.column("first").to_numpy().view(np.uint64)
    totals = counts[kinds == toxicity.WORD].sum(axis=0)
    return toxicity.Contrast(kinds[known], keys[known], firsts[known], counts[known], totals)


@pytest.mark.parametrize("discount", [0.5, 1.0])
def test_toxicity_ratios_match_sets_of_contexts(monkeypatch, discount):
    model = trained(discount, monkeypatch)
    for text in (*ORDINARY, *TOXIC, "x new a", "new"):
        assert model.ratios(Words(pa.array([text]))) == pytest.approx(plain_ratios(text, discount))


def test_every_word_counts_towards_toxicity(monkeypatch):
    model = trained(0.5, monkeypatch)
    texts = ["x x", "x x a", "x x " + "a b c " * 20_000, "a b c " * 20_000, "", None]
    two, three, many, none, *empty = model.margins(pa.array(texts))
    assert two > three > many > none and empty == [0, 0]


PARAGRAPHS = ["The first paragraph tells a story, slowly and in full.", "The second one goes on; it has more to say.", "The end."]
SITE = "<nav><ul><li><a href='/a'>Home</a></li><li><a href='/b'>News</a></li></ul></nav>"


@pytest.fixture(scope="module")
def field():
    return extraction.trained_field()


@pytest.mark.parametrize(
    "page",
    [
        "<div><h1>Title</h1>{p}</div>",
        "<body>" + SITE + "<div class='zork'><h1>Title</h1><div>{p}</div></div><footer>Copyright</footer></body>",
        "<article><header><h1>Title</h1></header>{p}</article>",
        "<article><h1>Title</h1>{p}<div class='promo'>Buy it now.</div></article><div class='widget'><p>Sunny today.</p></div>",
    ],
)
def test_articles_in_plain_markup_are_whole(field, page):
    html = page.replace("{p}", "".join(f"<p>{text}</p>" for text in PARAGRAPHS))
    assert extraction.main_text(html, field) == "\n\n".join(["Title", *PARAGRAPHS])


def test_a_line_break_is_a_space(field):
    assert [b[0] for b in extraction.blocks("<p>one<br/>two<br>three</p>")] == ["one two three"]


def test_viterbi_finds_the_best_of_all_labellings():
    rng = np.random.default_rng(6)
    for _ in range(20):
        field = extraction.Field()
        field.step = rng.normal(size=(2, 2))
        page = [(f"f{k}",) for k in range(7)]
        field.weight = {f"f{k}": float(rng.normal()) for k in range(7)}

        def score(labels):
            own = sum(field.weight[f"f{k}"] for k, label in enumerate(labels) if label)
            return own + sum(field.step[a, b] for a, b in zip(labels, labels[1:]))

        assert field.viterbi(page).astype(int).tolist() == list(max(product((0, 1), repeat=7), key=score))


def test_items_without_id_and_of_few_words(spark):
    benchmark = spark.createDataFrame(
        [(None, "one item that has no id"), (2, "The answer"), (3, "forty-two"), (4, ""), (5, None)], "item_id bigint, text string"
    )
    docs = [(1, "here is one item that has no id"), (2, "this is the answer."), (3, "the other answer"), (4, "forty two")]
    found = decontamination.find_benchmark_items(spark.createDataFrame(docs, "doc_id bigint, text string"), benchmark)
    leaks = {r["doc_id"]: [tuple(x) for x in r["leaks"]] for r in found.collect()}
    assert leaks == {1: [(None, 1.0)], 2: [(2, 1.0)], 3: [], 4: [(3, 1.0)]}


def plain_alignment(item, text):
    """Smith-Waterman, cell by cell."""
    best, above = 0, [0] * (len(text) + 1)
    for word in item:
        here = [0]
        for k, other in enumerate(text):
            here.append(max(0, above[k] + (2 if word == other else -1), above[k + 1] - 1, here[-1] - 1))
        best, above = max(best, *here), here
    return best / (2 * len(item))


def test_alignment_matches_every_cell_by_hand():
    rng = np.random.default_rng(3)
    for _ in range(30):
        item, windows = rng.integers(1, 5, 9).astype(np.uint64), rng.integers(1, 6, (4, 20)).astype(np.uint64)
        assert decontamination.align(item, windows).tolist() == [plain_alignment(item.tolist(), w.tolist()) for w in windows]


def test_neighbours_among_equally_distant_and_extreme_vectors(spark):
    size = 1200
    rows = [(i, [1.0 if k == i else 0.0 for k in range(size)]) for i in range(size)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = neighbours.nearest(table, F.col("vec_id") == 600, k=3).collect()
    assert sorted((r["rank"], r["vec_id"], r["score"]) for r in got) == [(1, 0, 0.0), (2, 1, 0.0), (3, 2, 0.0)]
    extreme = [(1, [1e-200, 1e-200]), (2, [1e200, 0.0]), (3, [0.0, 3.0]), (4, [2.0, 2.0])]
    table = spark.createDataFrame(extreme, "vec_id bigint, embedding array<double>")
    got = neighbours.nearest(table, F.col("vec_id") == 1).collect()
    assert sorted((r["rank"], r["vec_id"], round(r["score"], 6)) for r in got) == [(1, 4, 1.0), (2, 2, 0.707107), (3, 3, 0.707107)]
