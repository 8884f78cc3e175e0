"""The corpus operators against brute force, exact round trips and known answers.

Texts, ids and labels are made up for the tests, odd ones included.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import (
    chat,
    components,
    decontamination,
    exchange,
    extraction,
    language_model,
    neighbours,
    packing,
    quality,
    similar,
    tokens,
    toxicity,
    words,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
DOC = "doc_id bigint, text string, extra string"


def split(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(LOWER))


def made_up_texts(count: int, seed: int = 1) -> list[str]:
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeio", k=rng.randint(1, 6))) for _ in range(400)]
    return [" ".join(rng.choices(vocabulary, k=rng.randint(1, 120))) for _ in range(count)]


@pytest.fixture(scope="module")
def docs(spark):
    """Ordinary texts, near and exact copies, a repeated row, nulls, empty and long texts."""
    texts = made_up_texts(60)
    rng = random.Random(2)
    for text in texts[:20]:
        changed = text.split()
        changed[rng.randrange(len(changed))] = "changed"
        texts += [" ".join(changed), text.upper()]
    texts += [None, "", " \n", "one", "one", "a b c d", "a b c d", "É é <|end|> ß x", "w " * 30_000]
    rows = [(i, text, "x") for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, "no id", None)], DOC).repartition(4)


def test_words_do_not_depend_on_windows(monkeypatch):
    texts = [*made_up_texts(30), None, "", "A b\tC", "x" * 500]
    whole = words.Words(pa.array(texts))
    monkeypatch.setattr(words, "WINDOW", 32)
    parts = words.Words(pa.array(texts))
    assert (whole.hashes == parts.hashes).all() and (whole.rows == parts.rows).all()
    named: dict[str, int] = {}
    for i, text in enumerate(texts):
        own = whole.hashes[whole.rows[i] : whole.rows[i + 1]].tolist()
        assert len(own) == len(split(text))
        assert all(named.setdefault(w, h) == h for w, h in zip(split(text), own))
    assert len(set(named.values())) == len(named)


def test_conversations_come_back_exactly(spark):
    said = ["", None, "plain", "<|end|> a <&|b <|join|>", "<|start:user|>", "<", "|", "&|>", r"\### Assistant: </turn> ok"]
    rng, rows = random.Random(3), []
    for conv in range(25):
        for turn in range(rng.randint(1, 9)):
            rows.append((conv, turn, rng.choice(["user", "assistant", "a|>b<|", None]), rng.choice(said), 1))
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, segments int")
    got = chat.format_conversations(turns).select(
        "conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"), "segments"
    )
    found = {r["conv_id"]: r for r in got.collect()}
    assert len(found) == 25
    for conv, r in found.items():
        own = [(x[2] or "", x[3] or "") for x in rows if x[0] == conv]
        assert [tuple(t) for t in r["turns"]] == own
        assert "".join(s["text"] for s in r["segments"]) == r["formatted"]
        assert sum(s["trained"] for s in r["segments"]) == sum(role == "assistant" for role, _ in own)
        merged = sum(i == 0 or own[i][0] != own[i - 1][0] for i in range(len(own)))
        assert r["formatted"].count(chat.START) == merged


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, k) for k in range(101, 140)] + [(200, 200)]
    found = components.components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    assert {r["node"]: r["root"] for r in found} == {**dict.fromkeys(range(51), 0), **dict.fromkeys(range(100, 140), 100)}


@pytest.mark.parametrize("cell, guides", [(5_000_000, 100), (100, 0), (60, 1)])
def test_similar_documents_match_all_pairs(docs, monkeypatch, cell, guides):
    monkeypatch.setattr(similar, "CELL", cell)
    monkeypatch.setattr(similar, "GUIDES", guides)
    sets, parent = {}, {}
    for r in docs.filter("doc_id is not null").collect():
        own = split(r["text"])
        sets[r["doc_id"]] = {tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set()
        parent[r["doc_id"]] = r["doc_id"]

    def root(x: int) -> int:
        return x if parent[x] == x else root(parent[x])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    got = similar.similar_documents(docs).collect()
    assert len(got) == docs.count()
    for r in got:
        if r["doc_id"] is not None:
            assert (r["n_shingles"], r["component_id"]) == (len(sets[r["doc_id"]]), root(r["doc_id"]))


def test_large_cells_of_near_copies_are_searched_in_blocks(spark, monkeypatch):
    """Two made-up pages in many versions share half their words, and one more page links with neither."""
    monkeypatch.setattr(similar, "CELL", 1000)
    monkeypatch.setattr(similar, "GUIDES", 2)
    rng = random.Random(4)
    shared, rows = [f"both{k}" for k in range(60)], []
    for page in range(2):
        for _ in range(40):
            text = shared + [f"page{page}x{k}" for k in range(40)]
            text[rng.randrange(100)] = f"new{len(rows)}"
            rows.append((len(rows), " ".join(text)))
    rows.append((80, " ".join(shared + [f"third{k}" for k in range(40)])))
    found = similar.similar_documents(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: i // 40 * 40 for i in range(81)}


def test_tasks_hold_no_more_text_when_the_corpus_grows(docs, monkeypatch):
    size = sum(len((r["text"] or "").encode()) for r in docs.collect())
    assert tokens.shares(docs) == 8 and tokens.shares(docs.limit(0)) == 8
    scored = sorted(map(tuple, language_model.score_documents(docs.withColumn("train", F.lit(True))).collect()), key=str)
    grouped = sorted(map(tuple, similar.similar_documents(docs).collect()), key=str)
    monkeypatch.setattr(tokens, "SHARE_BYTES", size // 20)
    assert tokens.shares(docs) in (20, 21)
    dealt, ways = [], language_model.Exchange
    monkeypatch.setattr(language_model, "Exchange", lambda blocks, shifts: dealt.append(blocks) or ways(blocks, shifts))
    monkeypatch.setattr(similar, "Exchange", lambda blocks, shifts: dealt.append(blocks) or ways(blocks, shifts))
    again = sorted(map(tuple, language_model.score_documents(docs.withColumn("train", F.lit(True))).collect()), key=str)
    assert [r[:5] for r in again] == [r[:5] for r in scored]
    assert sorted(map(tuple, similar.similar_documents(docs).collect()), key=str) == grouped
    assert len(dealt) == 2 and min(dealt) >= 20


@pytest.mark.parametrize("fan", [4096, 2])
def test_corpus_scores_match_counts_by_hand(docs, monkeypatch, fan):
    monkeypatch.setattr(exchange, "FAN", fan)  # 2: totals take several hops
    marked = docs.withColumn("train", F.col("doc_id") % 3 != 0)
    rows, learnt, pairs, triples = marked.collect(), Counter(), Counter(), Counter()
    for r in rows:
        own = [*split(r["text"]), None]
        if r["train"]:
            learnt.update(own)
            pairs.update(zip([None, *own], own))
            triples.update(zip([None, *own], own, own[1:]))
    total, distinct, strength = sum(learnt.values()), len(learnt), 20.0
    expected = {}
    for r in rows:
        own, base, score = [*split(r["text"]), None], 0.0, 0.0
        for i, word in enumerate(own):
            before = own[i - 1] if i else None
            p = (learnt[word] + 1) / (total + distinct + 1)
            base += math.log10(p)
            p = (pairs[before, word] + strength * p) / (learnt[before] + strength)
            if i:
                context = (own[i - 2] if i > 1 else None, before)
                p = (triples[*context, word] + strength * p) / (pairs[context] + strength)
            score += math.log10(p)
        expected[r["doc_id"]] = (len(own), sum(learnt[w] > 0 for w in own), total, base, score)
    got = language_model.score_documents(marked, strength).collect()
    assert len(got) == len(rows)
    for r in got:
        assert tuple(r[2:5]) == expected[r["doc_id"]][:3]
        assert r[5:] == pytest.approx(expected[r["doc_id"]][3:], rel=1e-9)


def test_texts_that_occur_twice_are_likelier(spark):
    texts = made_up_texts(40)
    rows = [(i, text, True) for i, text in enumerate(texts + texts[:10])]
    got = language_model.score_documents(spark.createDataFrame(rows, "doc_id bigint, text string, train boolean"))
    once = language_model.score_documents(spark.createDataFrame(rows[:40], "doc_id bigint, text string, train boolean"))
    twice, alone = ({r["doc_id"]: r["score"] for r in x.collect()} for x in (got, once))
    assert all(twice[i] > alone[i] for i in range(10))


def test_encoding_word_by_word_is_encoding_whole_texts():
    encoder = tokens.Encoder(tokens.read_tokenizer(tokens.default_tokenizer()))
    texts = ["", None, "ΑΣ ΑΣ. x", "a <|endoftext|> c<|startoftext|>d", "é É ĠĠ", "I'll DON'T 12a ３", "z q\x1cw\x00", "　"]
    texts += ["<|ENDOFTEXT|> <|endoftext|> x<|EndOfText|>", "X<|endoftext|> <|STARTOFTEXT|> <|startoftext|>"]
    texts += made_up_texts(20)
    ids, ends = encoder.texts(pa.array(texts))
    for text, begin, end in zip(texts, ends, ends[1:]):
        assert encoder.tokenizer.encode(text or "", add_special_tokens=False).ids == ids[begin:end].tolist()


def test_length_histogram_answers_every_limit(spark):
    lengths = [1, 1, 4, 7, 7, 7, 20]
    got = tokens.length_histogram(spark.createDataFrame([(n,) for n in lengths], "n_tokens bigint")).collect()
    assert {r["n_tokens"] for r in got} == set(lengths)
    for r in got:
        limit = r["n_tokens"]
        assert r["documents"] == lengths.count(limit) and r["documents_longer"] == sum(n > limit for n in lengths)
        assert r["tokens_if_truncated"] == sum(min(n, limit) for n in lengths)
        assert r["tokens_if_dropped"] == sum(n for n in lengths if n <= limit)
        assert r["quantile"] == pytest.approx(sum(n <= limit for n in lengths) / len(lengths))


def test_packed_pieces_rebuild_every_document(docs):
    named = docs.filter("doc_id is not null").distinct()
    encoder = tokens.Encoder(tokens.read_tokenizer(tokens.default_tokenizer()))
    pieces = packing.pack_documents(named, tokens.default_tokenizer(), context=64).collect()
    assert len({r["sequence_id"] for r in pieces}) == len(pieces)
    rebuilt: dict[int, list] = {}
    for r in sorted(pieces, key=lambda r: (r["doc_id"], r["start"])):
        own = rebuilt.setdefault(r["doc_id"], [])
        assert r["start"] == len(own) and r["length"] <= 64 and r["length"] & (r["length"] - 1) == 0
        own += np.frombuffer(r["ids"], "<u4").tolist()
    for r in named.collect():
        assert rebuilt[r["doc_id"]] == [*encoder.tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 2]


def test_benchmark_items_are_found_in_edited_copies(spark):
    texts = made_up_texts(40, seed=5)
    items = [t for t in texts if 20 <= len(t.split()) <= 60][:5]
    edited = items[1].split()
    edited[7] = edited[15] = "other"
    del edited[10]
    around = made_up_texts(6, seed=77)
    rows = [
        (1, f"{around[0]} {items[0].upper()}! {around[1]}"),
        (2, f"{around[2]} {', '.join(edited)} {around[3]}"),
        (3, around[4]),
        (4, None),
        (5, ""),
        (6, items[2]),
    ]
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (8, "too short")], "item_id bigint, text string")
    found = decontamination.find_benchmark_items(spark.createDataFrame(rows, "doc_id bigint, text string"), benchmark)
    leaks = {r["doc_id"]: {x["item_id"]: x["score"] for x in r["leaks"]} for r in found.collect()}
    assert leaks[1] == {0: 1.0} and leaks[6] == {2: 1.0}
    assert list(leaks[2]) == [1] and 0.6 < leaks[2][1] < 1
    assert not leaks[3] and not leaks[4] and not leaks[5]


def test_benchmark_in_parts_gives_the_same_items(spark, monkeypatch):
    texts = made_up_texts(12, seed=8)
    docs = spark.createDataFrame([(i, f"{a} {b}") for i, (a, b) in enumerate(zip(texts, texts[1:]))], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([*enumerate(texts), (None, texts[3])], "item_id bigint, text string")
    whole = sorted(map(str, decontamination.find_benchmark_items(docs, benchmark).collect()))
    monkeypatch.setattr(decontamination, "BENCHMARK_BYTES", 1000)
    assert sorted(map(str, decontamination.find_benchmark_items(docs, benchmark).collect())) == whole


@pytest.mark.parametrize("length", [16, 30, 60])
def test_benchmark_items_are_found_with_every_fifth_word_replaced(spark, length):
    """Also where an exact copy stands in another document."""
    item = [f"word{i}" for i in range(length)]
    edited = [f"other{i}" if i % 5 == 4 else word for i, word in enumerate(item)]
    rows = [(1, " ".join(["before", *edited, "after"])), (2, " ".join(item))]
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id bigint, text string")
    for docs in (rows, rows[:1]):
        found = decontamination.find_benchmark_items(spark.createDataFrame(docs, "doc_id bigint, text string"), benchmark)
        leaks = {r["doc_id"]: {x["item_id"]: x["score"] for x in r["leaks"]} for r in found.collect()}
        assert list(leaks[1]) == [7] and 0.65 < leaks[1][7] < 0.8


@pytest.mark.parametrize("factor, recall", [(1.0, 1.0), (0.7, 0.9)])
def test_neighbours_match_brute_force(spark, factor, recall):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 12)).astype(np.float32)
    vectors[5:400] = vectors[5]  # many equal vectors
    odd = [(2000, None), (2001, [0.0] * 12), (2002, [float("nan")] * 12), (2003, [None] * 12), (2004, [1.0, 2.0])]
    rows = [*((i, v.tolist()) for i, v in enumerate(vectors)), *odd]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    got = neighbours.nearest(table, F.col("vec_id") % 50 == 0, factor=factor).collect()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    hits = 0
    for query in range(0, 1500, 50):
        cosine = np.round(unit @ unit[query], 12)
        cosine[query] = -np.inf
        best = np.lexsort((np.arange(1500), -cosine))[:5].tolist()
        own = [r["vec_id"] for r in sorted((r for r in got if r["query_id"] == query), key=lambda r: r["rank"])]
        hits += len({*own} & {*best})
        assert factor < 1 or own == best
    assert hits >= recall * 150 and len(got) == 150


def test_extraction_of_a_layout_it_was_not_trained_on():
    field = extraction.trained_field()
    page = (
        "<!doctype html><html><head><title>t</title><script>var a='<p>no</p>'</script></head><body>"
        "<nav><a href=/>Home</a></nav><div class='cookie'>We use cookies.</div><article><h1>A &amp; B</h1>"
        "<p>First  <i>para</i>graph&nbsp;of\nit.<p>Second one, with a <a href=x>link</a> inside it.</article>"
        "<div id=comments><div class=comment><p>I disagree with this.</p></div></div><footer>&copy; me</footer>"
    )
    assert extraction.main_text(page, field) == "A & B\n\nFirst paragraph of it.\n\nSecond one, with a link inside it."
    assert extraction.main_text(None, field) == extraction.main_text("", field) == ""
    assert extraction.main_text("<p", field) == extraction.main_text("<nav><a href=x>a</a></nav>", field) == ""


@pytest.mark.parametrize("begin", ["<body>", "<body class=home>\n", "", "<img src=x>", "<noscript><img src=x></noscript><body>"])
def test_a_head_without_an_end_tag_hides_no_article(begin):
    field = extraction.trained_field(100)
    head = "<!doctype html><html><head><meta charset=utf-8>\n<title>no</title><style>p{}</style><script>var no</script>"
    rest = "<article><h1>A heading</h1><p>First paragraph of it.<p>Second one, a little longer.</article>"
    expected = "A heading\n\nFirst paragraph of it.\n\nSecond one, a little longer."
    assert extraction.main_text(head + begin + rest, field) == expected
    assert extraction.main_text(f"{head}</head>{begin}{rest}", field) == expected
    assert [text for text, *_ in extraction.blocks(f"{head}Bare text<p>and more")] == ["Bare text", "and more"]


def test_classifiers_on_held_out_documents(spark):
    """Bad texts shout; toxic ones hold two of four made-up insults."""
    rng, rows, labels = random.Random(4), [], []
    for i, text in enumerate(made_up_texts(900, seed=6)):
        good, toxic = i % 4 > 0, i % 5 == 0
        own = text.split()
        if toxic:
            own += rng.sample(["blorg", "snarf", "grunk", "zwop"], 2)
        rng.shuffle(own)
        rows.append((i, " ".join(own) if good else "!! ".join(own).upper() + "!!", "kept"))
        labels.append((i, int(good), int(toxic)))
    rows += [(5000, None, None), (5001, "", None)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, label string")
    known = spark.createDataFrame(labels, "doc_id bigint, good int, toxic int")
    learnt = known.filter("doc_id < 600")
    scored = quality.score_quality(table, learnt.select("doc_id", F.col("good").alias("label")))
    scored = toxicity.score_toxicity(scored, learnt.select("doc_id", F.col("toxic").alias("label")))
    assert scored.columns == ["doc_id", "text", "label", "quality", "toxicity"] and scored.count() == len(rows)
    held = scored.join(known, "doc_id").filter("doc_id >= 600").collect()
    assert sum((r["quality"] >= 0.5) == bool(r["good"]) for r in held) >= 0.97 * len(held)
    assert sum((r["toxicity"] >= 0.5) == bool(r["toxic"]) for r in held) >= 0.95 * len(held)
    assert all(0 <= r[c] <= 1 for r in scored.filter("doc_id >= 5000").collect() for c in ("quality", "toxicity"))


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], DOC)
    labels = spark.createDataFrame([], "doc_id bigint, label int")
    path = tokens.default_tokenizer()
    results = [
        similar.similar_documents(none),
        language_model.score_documents(none.withColumn("train", F.lit(True))),
        quality.score_quality(none, labels),
        toxicity.score_toxicity(none, labels),
        packing.pack_documents(none, path),
        tokens.token_length_histogram(none, path),
        decontamination.find_benchmark_items(none, spark.createDataFrame([], "item_id bigint, text string")),
        extraction.extract_text(none.withColumn("html", F.lit("x"))),
        chat.format_conversations(spark.createDataFrame([], "conv_id int, turn int, role string, text string")),
        neighbours.nearest(spark.createDataFrame([], "vec_id bigint, embedding array<float>"), F.lit(True)),
    ]
    assert [df.count() for df in results] == [0] * len(results)
