"""The main text of web pages, by a linear-chain conditional random field over blocks.

A page is read as its leaf blocks, the runs of text between block-level tags. The features
of a block are the tags, classes and ids around it and the look of its text; the field
weighs them together with the labels of neighbouring blocks, and Viterbi's algorithm finds
the likeliest labels of the whole page.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.layouts import labelled_pages

# Elements whose text flows on within a block.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strong sub sup "
    "time tt u var wbr".split()
)
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is never shown as text.
HIDDEN = frozenset("head script style title noscript template iframe object svg textarea select option".split())
# What can stand in a page's head; anything else ends it, as its end tag may be left out.
IN_HEAD = frozenset("base link meta noframes noscript script style template title".split())
# What an opening tag closes when it is still open.
CLOSES = {"p": {"p"}, "li": {"li"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}}
SPACE = re.compile(r"\s+")
NAME = re.compile(r"[a-z]+")
BROKEN_TAG = re.compile(r"</?[a-zA-Z]")


class Blocks(HTMLParser):
    """Collects (text, its links' characters, tags around it, names around it) of a page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[str, int, tuple[str, ...], frozenset[str]]] = []
        self.open: list[tuple[str, frozenset[str]]] = []
        self.text: list[str] = []
        self.linked = self.hidden = self.links = 0

    def finish(self) -> None:
        """Ends the current block."""
        text = SPACE.sub(" ", "".join(self.text)).strip()
        if text:
            names = frozenset().union(*(n for _, n in self.open))
            self.found.append((text, self.linked, tuple(t for t, _ in self.open if t not in INLINE), names))
        self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag not in INLINE and tag != "br":
            self.finish()
        if tag not in IN_HEAD:
            self._end_head()
        if tag in VOID:
            return
        if tag in CLOSES:
            self._close(CLOSES[tag])
        told = [v for k, v in attrs if k in ("class", "id", "role") and v]
        self.open.append((tag, frozenset(NAME.findall(" ".join(told).lower())) if told else frozenset()))
        self.hidden += tag in HIDDEN
        self.links += tag == "a"

    def _end_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self._cut(len(self.open) - 1)

    def _close(self, tags: set[str]) -> None:
        """Closes the innermost open element of ``tags``, within its list or table."""
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] in tags:
                return self._cut(k)
            if self.open[k][0] not in INLINE:
                return None
        return None

    def _cut(self, k: int) -> None:
        for tag, _ in self.open[k:]:
            self.hidden -= tag in HIDDEN
            self.links -= tag == "a"
        del self.open[k:]

    def handle_endtag(self, tag: str) -> None:
        if tag == "br":  # of <br/>
            return None
        if tag not in INLINE:
            self.finish()
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                return self._cut(k)
        return None

    def handle_data(self, data: str) -> None:
        if self.hidden and not data.isspace():
            self._end_head()
        if not self.hidden:
            self.text.append(data)
            if self.links:
                self.linked += len(data)


def blocks(html: str) -> list[tuple[str, int, tuple[str, ...], frozenset[str]]]:
    """The page's leaf blocks in order; a tag that is broken off at the end of the page is no text."""
    page = Blocks()
    page.feed(html)
    if BROKEN_TAG.match(page.rawdata):
        page.rawdata = ""
    page.close()
    page.finish()
    return page.found


@lru_cache(maxsize=100_000)
def _around(tags: tuple[str, ...], names: frozenset[str]) -> tuple[str, ...]:
    return (*{f"in {t}" for t in tags}, f"tag {tags[-1] if tags else ''}", *(f"name {n}" for n in names))


def features(block: tuple[str, int, tuple[str, ...], frozenset[str]]) -> tuple[str, ...]:
    text, linked, tags, names = block
    return (
        *_around(tags, names),
        f"length {min(len(text), 1000).bit_length()}",
        f"linked {4 * min(linked, len(text)) // len(text)}",
        f"ends {text[-1] in '.!?:;'}",
        "any",
    )


class Field:
    """Weights of features for article blocks against others, and of neighbouring labels."""

    def __init__(self) -> None:
        self.weight: dict[str, float] = {}
        self.step = np.zeros((2, 2))

    def potentials(self, page: list[tuple[str, ...]]) -> np.ndarray:
        weight = self.weight
        return np.array([sum([weight.get(f, 0.0) for f in block]) for block in page])

    def marginals(self, score: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each block's probability to be article, and the expected pairs of labels."""
        node = np.column_stack([np.zeros(len(score)), score])
        ahead, back = node.copy(), np.zeros_like(node)
        for k in range(1, len(node)):
            ahead[k] += np.logaddexp(ahead[k - 1, 0] + self.step[0], ahead[k - 1, 1] + self.step[1])
        for k in range(len(node) - 2, -1, -1):
            after = node[k + 1] + back[k + 1]
            back[k] = np.logaddexp(self.step[:, 0] + after[0], self.step[:, 1] + after[1])
        total = np.logaddexp(*ahead[-1])
        pairs = ahead[:-1, :, None] + self.step + (node + back)[1:, None, :] - total
        return np.exp((ahead + back)[:, 1] - total), np.exp(pairs).sum(axis=0)

    def train(self, pages: list[list[tuple[str, ...]]], labels: list[np.ndarray], rounds: int = 12) -> None:
        """Stochastic gradient ascent on the labels' log-likelihood, with shrinking steps."""
        order, rng = np.arange(len(pages)), np.random.default_rng(5)
        for done in range(rounds):
            rng.shuffle(order)
            rate = 0.3 / (1 + done)
            for i in order:
                truth = labels[i]
                likely, pairs = self.marginals(self.potentials(pages[i]))
                seen = np.zeros((2, 2))
                np.add.at(seen, (truth[:-1], truth[1:]), 1)
                self.step += rate * ((seen - pairs) / len(truth) - 1e-3 * self.step)
                for block, miss in zip(pages[i], truth - likely):
                    if abs(miss) > 1e-3:
                        for f in block:
                            self.weight[f] = self.weight.get(f, 0.0) * (1 - 1e-4) + rate * float(miss)

    def viterbi(self, page: list[tuple[str, ...]]) -> np.ndarray:
        """The likeliest labels of all blocks together: true for the article's."""
        stay, other = 0.0, 0.0
        (a, b), (c, d) = self.step.tolist()
        came: list[tuple[int, int]] = []
        for k, score in enumerate(self.potentials(page).tolist()):
            if k:
                came.append((int(other + c > stay + a), int(other + d > stay + b)))
                stay, other = max(stay + a, other + c), max(stay + b, other + d)
            other += score
        label = int(other > stay)
        out = [label]
        for before in reversed(came):
            label = before[label]
            out.append(label)
        return np.array(out[::-1], bool)


def trained_field(pages: int = 800) -> Field:
    """The field learnt from ``pages`` labelled pages."""
    read = [blocks(page) for page in labelled_pages(pages)]
    labels = [np.array([text.startswith("¶") for text, *_ in page]).astype(int) for page in read]
    plain = [[features((text.lstrip("¶"), *rest)) for text, *rest in page if text != "¶"] for page in read]
    field = Field()
    field.train(plain, labels)
    return field


def main_text(html: str | None, field: Field) -> str:
    """The article's blocks, with an empty line between them (no article: empty)."""
    found = blocks(html or "")
    if not found:
        return ""
    keep = field.viterbi([features(block) for block in found])
    return "\n\n".join(block[0] for block, kept in zip(found, keep) if kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """All rows and columns of ``pages`` and ``text``, the main text of their ``html``.

    A null or empty page has an empty text, and a table without rows gives none. Pages are
    read one by one and whole, so a task holds the longest one; repeated rows have the same
    text. ``text`` replaces a column of that name.
    """
    field = trained_field()

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for html in batches:
            yield pa.array([main_text(page.as_py(), field) for page in html], pa.string())

    return pages.withColumn("text", text(F.col("html").cast("string")))
