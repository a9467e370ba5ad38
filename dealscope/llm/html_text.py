"""Main text of web pages by the maximum-scoring subsequence of words and tags.

A page is a sequence of words and tags. A word scores its log odds of being article text,
given the element it stands in, how much of that is links, and the names of the elements
around it; a tag scores a cost. One linear scan finds the contiguous region with the highest
sum. The weights come from labelled pages: those that mark their article themselves, from
which the marked region is known. Where a page has such a mark, it counts more than the rest.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.llm.tables import read_table

# Labelled pages read at most to fit the weights.
MAX_LABELLED_PAGES = 200
# Elements whose text is never shown as part of an article.
HIDDEN = {"script", "style", "noscript", "template", "form", "button", "select", "textarea", "iframe", "svg", "head"}
# Elements and names that mark what stands beside an article, or inside it without being part of it.
ASIDE = {"nav", "header", "footer", "aside", "menu", "dialog"}
ASIDE_NAMES = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "cookie",
    "cookies", "disqus", "footer", "header", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup",
    "promo", "related", "share", "sharing", "sidebar", "social", "sponsored", "subscribe", "widget",
}
ARTICLE = {"article", "main"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
    "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
# Elements that a new block of the same kind closes when the page does not.
SELF_CLOSING = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
# Smallest gain of a word and cost of a tag, in nats, so that words always add and tags always take.
LEAST_SCORE = 0.02
# Score of a word inside the article that its page marks, and, negative, of one outside.
MARKED_SCORE = 10.0
# What a single name around a word can add to its score at most.
NAME_SCORE = 2.0
# Names that say what an element comes with or without, not what it is.
DESCRIBING = ("has-", "no-", "with-", "without-", "show-", "hide-")


class Step(NamedTuple):
    """A tag that opens or closes a block, or a block of text. ``features`` is the element it
    stands in, with its share of links, and the names around it; ``marked`` tells whether it
    lies in an element that the page marks as its article, and ``beside`` numbers the elements
    around it whose names say that they are no part of one."""

    features: tuple[str, ...]
    text: str
    n_words: int
    marked: bool
    beside: tuple[int, ...] = ()


class PageReader(HTMLParser):
    """Turns a page into steps."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        # Of each open element its tag, its kind, its names and its number.
        self.open: list[tuple[str, str, tuple[str, ...], int]] = []
        self.steps: list[Step] = []
        self.pieces: list[str] = []
        self.linked = self.numbered = 0
        # Number of the first element that marks an article.
        self.first_mark = math.inf

    def _hidden(self) -> bool:
        return any(kind == "hidden" for _, kind, *_ in self.open)

    def _marked(self) -> bool:
        return any(kind == "article" for _, kind, *_ in self.open)

    def _end_block(self) -> None:
        text = "".join(self.pieces)
        words, links = text.split(), self.linked
        self.pieces.clear()
        self.linked = 0
        if words:
            within = next((tag for tag, *_ in reversed(self.open) if tag not in INLINE), "body")
            share = "links" if 2 * links > len(text) else "text"
            names = dict.fromkeys(name for *_, names, _ in self.open for name in names)
            beside = tuple(number for _, kind, _, number in self.open if kind == "beside")
            self.steps.append(Step((f"{within} {share}", *names), " ".join(words), len(words), self._marked(), beside))

    def _step(self, tag: str) -> None:
        self.steps.append(Step((tag,), "", 0, self._marked()))

    def _kind(self, tag: str, attrs: list[tuple[str, str | None]], names: tuple[str, ...]) -> str:
        if tag in HIDDEN or tag in ASIDE:
            return "hidden"
        if any(key == "hidden" or (key == "aria-hidden" and value == "true") for key, value in attrs):
            return "hidden"
        if tag in ARTICLE or "main" in names:
            return "article"
        telling = [name for name in names if not name.startswith(DESCRIBING)]
        named = any(name in ASIDE_NAMES or not ASIDE_NAMES.isdisjoint(name.split("-")) for name in telling)
        return "beside" if named and tag not in ("html", "body") else ""

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        names = tuple(n for key, value in attrs if key in ("class", "id", "role") and value for n in value.lower().replace("_", "-").split())
        kind = self._kind(tag, attrs, names)
        self.numbered += 1
        if kind == "article":
            self.first_mark = min(self.first_mark, self.numbered)
        if tag in INLINE and not kind:
            if tag not in VOID:
                self.open.append((tag, kind, names, self.numbered))
            return
        self._end_block()
        if tag in SELF_CLOSING:
            self._close(tag, until={"ul", "ol", "table", "div", "article", "main", "section", "dl"})
        if tag not in VOID:
            self.open.append((tag, kind, names, self.numbered))
        self._step(tag)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def _close(self, tag: str, until: set[str] = frozenset()) -> None:
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                return
            if self.open[at][0] in until:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE and not any(kind for name, kind, *_ in self.open if name == tag):
            self._close(tag, until={name for name, *_ in self.open if name not in INLINE})
            return
        self._end_block()
        self._step(tag)
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._hidden():
            self.pieces.append(data)
            if any(tag == "a" for tag, *_ in self.open):
                self.linked += len(data)


def page_steps(html: str) -> list[Step]:
    """The steps of a page, without texts that stand beside the article by the names around them.

    An element that holds the marked article or most of the page's words is no such thing,
    whatever its name.
    """
    reader = PageReader()
    reader.feed(html)
    reader.close()
    reader._end_block()
    words, wrappers = Counter(), set()
    for step in reader.steps:
        words.update(dict.fromkeys(step.beside, step.n_words))
        if step.marked and step.n_words:
            wrappers.update(n for n in step.beside if n < reader.first_mark)
    total = sum(step.n_words for step in reader.steps)
    wrappers.update(number for number, n in words.items() if 2 * n > total)
    return [step for step in reader.steps if wrappers.issuperset(step.beside)]


def fit_weights(pages: Iterable[str]) -> dict[tuple[str, str], float]:
    """Log odds, per feature, of its words and its tags to lie in the marked article.

    Pages that mark no article teach nothing. Add-one smoothing keeps unseen elements at
    the overall odds, under the keys ``("word", "")`` and ``("tag", "")``.
    """
    seen: dict[bool, Counter] = {True: Counter(), False: Counter()}
    for html in pages:
        steps = page_steps(html)
        if any(step.marked for step in steps):
            for step in steps:
                kind, n = ("word", step.n_words) if step.n_words else ("tag", 1)
                for feature in ("", *step.features):
                    seen[step.marked][kind, feature] += n
    keys = {("word", ""), ("tag", ""), *seen[True], *seen[False]}
    return {key: math.log((seen[True][key] + 1) / (seen[False][key] + 1)) for key in keys}


def score(step: Step, weights: dict[tuple[str, str], float], has_mark: bool) -> float:
    """What a block of text adds to a region, or, below zero, what a tag takes from it."""
    element, *names = step.features
    if not step.n_words:
        return -LEAST_SCORE if has_mark else min(weights.get(("tag", element), weights["tag", ""]), 0.0) - LEAST_SCORE
    if has_mark:
        return step.n_words * (MARKED_SCORE if step.marked else -MARKED_SCORE)
    odds = weights.get(("word", element), weights["word", ""])
    # Names count by how far their words differ from all words of the labelled pages.
    around = (weights["word", name] - weights["word", ""] for name in names if ("word", name) in weights)
    odds += sum(max(-NAME_SCORE, min(NAME_SCORE, gain)) for gain in around)
    return step.n_words * (odds if abs(odds) > LEAST_SCORE else LEAST_SCORE)


def main_text(html: str | None, weights: dict[tuple[str, str], float]) -> str:
    """Text of the contiguous region of a page with the highest total score."""
    steps = page_steps(html or "")
    has_mark = any(step.marked and step.n_words for step in steps)
    total, start, best, span, tags = 0.0, 0, 0.0, (0, 0), set()
    for i, step in enumerate(steps):
        # Between two texts each kind of tag costs once: empty elements are no distance.
        if step.n_words:
            tags.clear()
        elif step.features in tags:
            continue
        else:
            tags.add(step.features)
        total += score(step, weights, has_mark)
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best:
            best, span = total, (start, i + 1)
    return " ".join(step.text for step in steps[slice(*span)] if step.n_words)


def extract_main_text(pages: DataFrame, max_labelled: int = MAX_LABELLED_PAGES) -> DataFrame:
    """Main text of every page, with its length in code points.

    Character references are decoded, white space inside a block becomes one space, and
    blocks are joined in page order by one space. A null or empty page, and one without
    an article, has an empty text. Repeated rows are extracted one by one, ``url`` may be
    null, and other columns are ignored. The weights are fitted on at most
    ``max_labelled`` pages that mark their article, chosen by a hash of their id.
    """
    labelled = (
        pages.where(F.lower("html").rlike("<(article|main)[ >]"))
        .orderBy(F.xxhash64("page_id"), "page_id", "html").select("html").limit(max_labelled)
    )
    weights = fit_weights(row.html for row in labelled.toLocalIterator())

    @F.pandas_udf("string")
    def text_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(html, weights) for html in batch], dtype=object)

    texts = pages.select("page_id", "url", text_of("html").alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def run_extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all stored pages."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
