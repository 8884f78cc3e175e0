"""Labelled pages for training: made-up articles in common page layouts.

Web pages differ in their frames far more than in what marks a block as part of the
article. A page is drawn from parts that stand around an article and from ways to hold
the article; every text in it is known to be article or not.
"""

from __future__ import annotations

import random

SYLLABLES = "ba ce di fo gu la me ni ro su ta ve zi no ra li con ter men".split()

# Ways to hold the article: opening and closing markup. {r}: a name that says nothing.
ARTICLES = [
    ("", ""),
    ("<div>", "</div>"),
    ("<div>", "</div>"),
    ("<div><div>", "</div></div>"),
    ("<section>", "</section>"),
    ("<div class='{r}'>", "</div>"),
    ("<div id='{r}'><div class='{r}'>", "</div></div>"),
    ("<article>", "</article>"),
    ("<main><article class='post'>", "</article></main>"),
    ("<main>", "</main>"),
    ("<div id='content'>", "</div>"),
    ("<div class='post-content entry'>", "</div>"),
    ("<div class='article-body'>", "</div>"),
    ("<div class='wrapper'><section class='story'>", "</section></div>"),
    ("<div id='main'><div class='text'>", "</div></div>"),
    ("<table><tr><td class='body'>", "</td></tr></table>"),
]

# Names of boxes that stand around or in an article and do not belong to it.
BOXES = (
    "ad ads advert advertisement banner promo promotion sponsor sponsored widget teaser popup modal overlay "
    "cookie consent notice alert subscribe newsletter signup social share related recommended pager toolbar"
).split()

# Parts that are not the article. {w}: a few words; {s}: sentences; {l}: links in a list; {b}: a box's name.
BEFORE = [
    "<div class='{b}'>{s}</div>",
    "<div class='{b}'><p>{s}</p></div>",
    "<div class='{r}'><ul>{l}</ul></div>",
    "<div>{a} {a} {a}</div>",
    "<nav><ul>{l}</ul></nav>",
    "<nav>{a} | {a} | {a}</nav>",
    "<header><h1>{w}</h1><p>{s}</p></header>",
    "<header class='site-header'><div class='logo'>{w}</div><ul class='menu'>{l}</ul></header>",
    "<div class='ad'>{s}</div>",
    "<div class='cookie-notice'><p>{s}</p><button>{w}</button></div>",
    "<div id='banner' class='advert'><p>{s}</p></div>",
    "<div class='breadcrumbs'>{a} &gt; {a}</div>",
    "<form action='/search'><label>{w}</label><input name='q'><button>{w}</button></form>",
    "<div role='navigation' class='navbar'><ul>{l}</ul></div>",
    "<div class='notice'>{s}</div>",
]
AFTER = [
    "<div class='{b}'>{s}</div>",
    "<div class='{b}'><h3>{w}</h3><p>{s}</p></div>",
    "<div class='{r}'><ul>{l}</ul></div>",
    "<ul>{l}</ul>",
    "<footer>&copy; {w} &middot; {s}</footer>",
    "<footer><p>{s}</p><ul>{l}</ul></footer>",
    "<div id='footer' class='copyright'><p>{s}</p></div>",
    "<aside><h3>{w}</h3><p>{s}</p></aside>",
    "<div class='sidebar'><h2>{w}</h2><ul>{l}</ul><p>{s}</p></div>",
    "<section class='comments'><h3>{w}</h3><div class='comment'><p>{s}</p></div><div class='comment'><p>{s}</p><p>{s}</p></div></section>",
    "<div id='comments'><ol><li class='comment'><b>{w}</b> <p>{s}</p></li></ol></div>",
    "<div class='related'><h4>{w}</h4><ul>{l}</ul></div>",
    "<form class='newsletter'><p>{s}</p><input><button>{w}</button></form>",
    "<div class='ad sponsored'>{s}</div>",
    "<div class='share social'>{a} {a} {a}</div>",
]
INSIDE = [
    "<div class='{b}'>{s}</div>",
    "<div class='{b}'><p>{s}</p></div>",
    "<div class='ad'>{s}</div>",
    "<aside>{s}</aside>",
    "<form><p>{s}</p><button>{w}</button></form>",
    "<div class='share-buttons'>{a} {a}</div>",
]


class Writer:
    """Draws texts; those of the article are marked by a first letter that no other has."""

    def __init__(self, seed: int):
        self.rng = random.Random(seed)

    def words(self, least: int, most: int) -> str:
        count = self.rng.randint(least, most)
        return " ".join("".join(self.rng.choices(SYLLABLES, k=self.rng.randint(1, 4))) for _ in range(count))

    def sentences(self) -> str:
        return " ".join(f"{self.words(2, 14).capitalize()}." for _ in range(self.rng.randint(1, 4)))

    def part(self, template: str) -> str:
        link = "<a href='/{0}'>{0}</a>"
        while "{" in template:
            for name, text in (
                ("{r}", self.words(1, 1)),
                ("{b}", self.rng.choice(BOXES)),
                ("{w}", self.words(1, 4)),
                ("{s}", self.sentences() if self.rng.random() < 0.8 else self.words(1, 25)),
                ("{a}", link.format(self.words(1, 2))),
                ("{l}", "".join(f"<li>{link.format(self.words(1, 2))}</li>" for _ in range(self.rng.randint(2, 7)))),
            ):
                template = template.replace(name, text, 1)
        return template

    def article(self) -> list[str]:
        """The article's blocks, each marked with a leading ``¶``."""
        tag = self.rng.choice(["h1", "h1", "h2"])
        title = f"<{tag}>¶{self.words(1, 12)}</{tag}>"
        blocks = [f"<header>{title}</header>" if self.rng.random() < 0.2 else title]
        divs = self.rng.random() < 0.15  # some pages hold every paragraph in a div
        for _ in range(self.rng.randint(1, 9)):
            text = self.rng.choice([self.sentences(), self.sentences(), self.words(1, 40), self.words(1, 6).upper()])
            if self.rng.random() < 0.15:
                text += f" <a href='/x'>{self.words(1, 3)}</a> {self.words(1, 8)}."
            wrap = self.rng.choice(["<p>{}</p>"] * 6 + ["<p><b>{}<br>", "<h2>{}</h2>", "<blockquote>{}</blockquote>", "<ul><li>{}</li></ul>", "<pre>{}</pre>"])
            blocks.append(("<div>{}</div>" if divs else wrap).format("¶" + text))
        if self.rng.random() < 0.25:
            blocks.insert(self.rng.randint(1, len(blocks)), self.part(self.rng.choice(INSIDE)))
        return blocks

    def page(self) -> str:
        opening, closing = self.rng.choice(ARTICLES)
        opening = self.part(opening)
        before = self.rng.sample(BEFORE, self.rng.randint(0, 4))
        after = self.rng.sample(AFTER, self.rng.randint(0, 4))
        parts = [*map(self.part, before), opening, *self.article(), closing, *map(self.part, after)]
        if self.rng.random() < 0.3:
            parts = ["<div class='page' id='container'>", *parts, "</div>"]
        return f"<html><head><title>{self.words(1, 5)}</title></head><body>{''.join(parts)}</body></html>"


def labelled_pages(count: int, seed: int = 1) -> list[str]:
    """``count`` pages; article blocks start with ``¶``, which is to be taken off."""
    writer = Writer(seed)
    return [writer.page() for _ in range(count)]
