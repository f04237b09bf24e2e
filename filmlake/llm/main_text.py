"""Main text of web pages, without the page around it.

The standard library's streaming parser turns a page into lines, one for each
block of text. Every line has a ratio of text to tags; smoothed with a Gaussian
over neighbouring lines, it is high in running text and low in menus and lists
of links. Lines above a threshold form clusters. The article is the element
around the heaviest cluster: one that the page marks as its article, or else the
innermost one around all clusters. All its lines belong to it, short ones too.
What is marked as a menu, header, footer, sidebar, notice, advert, form or comment
is left out wherever it stands. A mark by a mere class or id does not count for an
element that holds the heaviest cluster. If the name says more than that, as
"related-work" does, the element must also look the part: most of its text is in
links or in lines that are not dense.

Elements are numbered as they begin, with a link to the one around each, so memory
grows with the page and not with its depth.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, replace
from html.parser import HTMLParser

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.llm.tables import corpus_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rb rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that never belong to the main text.
OUTSIDE = frozenset(
    "aside button canvas dialog footer form head header iframe input menu nav noscript object script select style svg template textarea title".split()
)
OUTSIDE_ROLES = frozenset("alert banner complementary contentinfo dialog form navigation search".split())
#: Words in an element's class or id that mark the same kinds of content.
OUTSIDE_NAMES = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies
    disclaimer disqus footer header menu modal nav navbar navigation newsletter notice notices popup promo related
    replies reply respond responses share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
#: Words that say nothing more about an element beside those above.
PLAIN_NAMES = frozenset(
    """area articles bar block bottom box container content inner item items left links list main outer panel posts
    region right section site slot stories text top unit wrap wrapper""".split()
)
#: Those of comments, which can outweigh the article.
DISCUSSION_NAMES = frozenset("comment comments disqus replies reply respond responses".split())
CONTAINERS = frozenset("article body div main section td".split())
HEAD = frozenset("base head html link meta noscript script style template title".split())
NAME_WORDS = regex.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: A start of one of these ends an open paragraph.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()
)
#: Open elements that a start tag ends, unless they are outside the innermost of some others.
ENDS = {
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table", "tr"))),
    "tr": (("td", "th", "tr"), ("table",)),
    **dict.fromkeys(("tbody", "tfoot", "thead"), (("td", "th", "tr", "tbody", "tfoot", "thead"), ("table",))),
    "li": (("li",), ("ol", "ul")),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), ("dl",))),
}
#: Spread of the smoothing, in lines, and the share of the mean ratio a line must reach.
SPREAD, THRESHOLD = 1.0, 0.5
#: The share of the dense text from which on an element named after comments holds the article too.
MOST = 0.9


@dataclass
class Line:
    text: str
    tags: int
    inside: int  # the innermost container or named element around it
    linked: int  # characters in links


def marks_outside(tag: str, attributes: dict[str, str | None]) -> bool:
    return tag in OUTSIDE or (attributes.get("role") or "").lower() in OUTSIDE_ROLES or "hidden" in attributes


def outside_names(tag: str, attributes: dict[str, str | None]) -> tuple[set[str], bool]:
    """The words in an element's class and id that mark it as outside the main
    text, and whether one of these names says nothing else."""
    found, plain = set(), False
    if tag not in ("html", "body", "article", "main"):
        for name in f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split():
            words = {w.lower() for w in NAME_WORDS.findall(name)}
            if marks := words & OUTSIDE_NAMES:
                found |= marks
                plain |= words <= OUTSIDE_NAMES | PLAIN_NAMES
    return found, plain


class PageLines(HTMLParser):
    """Collects the lines of a page from parser events."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.open: list[tuple[str, bool, bool]] = []  # tag, whether it is outside the main text, whether it is in containers
        self.count: Counter[str] = Counter()  # of open elements by tag
        self.outside = 0
        self.container = 0
        self.kinds = ["page"]  # tag of each container element
        self.around = [0]  # the container around each
        self.named: dict[int, tuple[set[str], bool]] = {}  # containers that a class or id marks as outside
        self.text: list[str] = []
        self.tags = self.linked = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append(Line(text, self.tags, self.container, self.linked))
            self.tags = 0
        self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag not in INLINE:
            self.end_line()
        if tag in VOID:
            return
        if tag not in HEAD:
            self.end_element("head")
        if tag in ENDS_PARAGRAPH:
            self.end_element("p")
        for other in ENDS[tag][0] if tag in ENDS else ():
            self.end_element(other, ENDS[tag][1])
        names, plain = outside_names(tag, dict(attrs))
        outside = marks_outside(tag, dict(attrs)) or (tag in INLINE and plain)
        contains = tag in CONTAINERS or (bool(names) and not outside)
        self.open.append((tag, outside, contains))
        self.count[tag] += 1
        self.outside += outside
        if contains:
            if names:
                self.named[len(self.kinds)] = names, plain
            self.around.append(self.container)
            self.container = len(self.kinds)
            self.kinds.append(tag)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag not in INLINE:
            self.end_line()
        self.end_element(tag)

    def end_element(self, tag: str, within: tuple[str, ...] = ()) -> None:
        """End the innermost such element, if any, and what is still open inside
        it. The end of a paragraph or an inline element does not reach over the
        block it stands in, nor any over an element of ``within``."""
        if not self.count[tag]:
            return
        depth = len(self.open) - 1
        while self.open[depth][0] != tag:
            if self.open[depth][0] in within or ((tag in INLINE or tag == "p") and self.open[depth][0] not in INLINE):
                return
            depth -= 1
        for name, outside, contains in self.open[depth:]:
            self.outside -= outside
            self.count[name] -= 1
            if contains:
                self.container = self.around[self.container]
        del self.open[depth:]

    def handle_data(self, data: str) -> None:
        if not self.outside:
            self.text.append(data)
            self.linked += len(data) if self.count["a"] else 0


def smoothed(ratios: np.ndarray) -> np.ndarray:
    reach = int(3 * SPREAD)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SPREAD) ** 2)
    weights = np.convolve(np.ones(len(ratios)), kernel)[reach:-reach]
    return np.convolve(ratios, kernel)[reach:-reach] / weights


def dense_clusters(lines: list[Line]) -> tuple[np.ndarray, np.ndarray]:
    """Which lines are dense, and which are in the heaviest cluster."""
    sizes = np.array([len(line.text) for line in lines], float)
    ratios = smoothed(sizes / np.array([max(1, line.tags) for line in lines]))
    dense = ratios >= THRESHOLD * ratios.mean()
    cluster = np.where(dense, np.cumsum(np.r_[dense[0], dense[1:] & ~dense[:-1]]), 0)
    return dense, cluster == np.argmax(np.bincount(cluster[dense], sizes[dense]))


def held(page: PageLines, lines: list[Line], amounts: Iterable[float]) -> np.ndarray:
    """The sum over the lines in each container, those further inside included."""
    total = np.zeros(len(page.kinds))
    np.add.at(total, [line.inside for line in lines], list(amounts))
    for inner in range(len(total) - 1, 0, -1):
        total[page.around[inner]] += total[inner]
    return total


def inside_of(page: PageLines, chosen: set[int]) -> list[bool]:
    """Whether each container is one of the chosen or inside one."""
    found = [0 in chosen]
    for inner in range(1, len(page.kinds)):
        found.append(inner in chosen or found[page.around[inner]])
    return found


def without_named(page: PageLines) -> list[Line]:
    """The lines of a page without those in elements that a class or id marks as
    outside. An element stays if it holds most of the heaviest cluster; one named
    after comments must hold nearly all dense text. If its name says more than the
    mark, it also stays unless most of its text is in links or not dense."""
    lines = page.lines
    if not lines or not page.named:
        return lines
    dense, heaviest = dense_clusters(lines)
    sizes = np.array([len(line.text) for line in lines], float)
    size, in_dense, in_heaviest = (held(page, lines, sizes * s) for s in (1, dense, heaviest))
    linked = held(page, lines, [line.linked for line in lines])
    dropped = set()
    for e, (names, plain) in page.named.items():
        looks = plain or 2 * linked[e] >= size[e] or 2 * in_dense[e] < size[e]
        outweighed = 2 * in_heaviest[e] <= in_heaviest[0] or (names & DISCUSSION_NAMES and in_dense[e] < MOST * in_dense[0])
        if looks and outweighed:
            dropped.add(e)
    gone = inside_of(page, dropped)
    kept, tags = [], 0
    for line in lines:
        tags += line.tags
        if not gone[line.inside]:
            kept.append(replace(line, tags=tags))
            tags = 0
    return kept


def main_text(html: str | None) -> str:
    """The article of a page: its lines in page order, joined by spaces, with
    character references decoded. Empty if the page has no text."""
    page = PageLines()
    page.feed(html or "")
    page.close()
    page.end_line()
    lines = without_named(page)
    if not lines:
        return ""
    dense, heaviest = dense_clusters(lines)
    in_heaviest, in_dense = held(page, lines, heaviest), held(page, lines, dense)
    marked = [e for e in np.flatnonzero(in_heaviest) if page.kinds[e] in ("article", "main")]
    # The innermost element around all dense lines is the last one to begin.
    article = marked[0] if marked else np.flatnonzero(in_dense == in_dense[0])[-1]
    chosen = inside_of(page, {int(article)})
    return " ".join(line.text for line in lines if chosen[line.inside])


def extracted(html: Column) -> Column:
    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text, na_action=None)

    return extract(html)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all pages and its length in characters."""
    pages = corpus_table(spark, folder, "pages")
    return pages.select("page_id", "url", extracted(F.coalesce("html", F.lit(""))).alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long")
    )
