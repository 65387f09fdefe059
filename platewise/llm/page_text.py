"""Main text of web pages: the article without what surrounds it.

A streaming parser turns a page into lines, one for each run of text between
block tags, and counts the tags that each line needs. Articles have much text for
few tags; menus and lists of links have the opposite. The ratios of text to tags
are smoothed over neighbouring lines by a Gaussian, so that a short paragraph
between long ones counts as text, and are parted in two clusters by a threshold.
The region that holds the lines of the upper cluster is the article; everything
in it stays, short lines included, but for elements that say what they are: menus,
footers, sidebars, notices, adverts, forms and reader comments.

Character references are decoded, white space in a line becomes one space, and
lines are joined by an empty line. A null or empty page, or one without text, has
an empty text. Broken markup is read as far as it goes. Repeated rows are read
alike; other columns stay, but ``text`` and ``n_chars`` are replaced.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.functions.workers import ship_by_value

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html legend li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
#: Elements whose content no reader sees as text.
UNSEEN = frozenset("audio canvas datalist head iframe math noscript object script style svg template title video".split())
#: Elements beside the article, wherever they stand. A header counts only outside the article.
BESIDE = frozenset("aside button dialog footer form input menu nav select textarea".split())
#: Words in a class, id or role that mark an element as standing beside the article.
BESIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "disqus footer menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted related respond search share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
ARTICLES = frozenset(("article", "main"))
_NAME = re.compile(r"[A-Za-z][a-z]*")
_OPENED = re.compile(r"<[A-Za-z/!?]")

SIGMA = 1.0  # of the smoothing, in lines
REACH = 3  # lines to either side that the smoothing looks at


def _stands_beside(tag: str, attributes: dict[str, str | None]) -> bool:
    """Whether an element says, by its name or attributes, that it is no part of an article."""
    if tag in BESIDE or "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return True
    if "display:none" in (attributes.get("style") or "").replace(" ", "").lower():
        return True
    if tag in ("html", "body", "main"):
        return False
    for name in f"{attributes.get('class') or ''} {attributes.get('id') or ''} {attributes.get('role') or ''}".split():
        words = [w.lower() for w in _NAME.findall(name)]
        if words and words[0] not in ("has", "no", "with", "without") and not BESIDE_NAMES.isdisjoint(words):
            return True
    return False


class PageReader(HTMLParser):
    """Lines of a page, each with its number of tags and the element it stands in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.parent, self.name, self.beside, self.unseen = [0], ["page"], [False], [False]
        self.open: list[int] = [0]
        self.counts: Counter[str] = Counter()  # open elements by name
        self.lines: list[tuple[str, int, int, int]] = []  # text, tags, characters in links, element
        self.parts: list[str] = []
        self.tags = self.linked = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append((text, self.tags, self.linked, self.open[-1]))
            self.tags = self.linked = 0
        self.parts.clear()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_line()
        elif tag in ("br", "td", "th"):
            self.parts.append(" ")
        self.tags += 1
        if tag in VOID:
            return
        if tag == "p" and self.counts["p"]:  # a paragraph ends where the next one starts
            self.close_element("p")
        above = self.open[-1]
        self.open.append(len(self.name))
        self.counts[tag] += 1
        self.parent.append(above)
        self.name.append(tag)
        self.unseen.append(self.unseen[above] or tag in UNSEEN)
        header = tag == "header" and not (self.counts["article"] or self.counts["main"])
        self.beside.append(self.beside[above] or header or _stands_beside(tag, dict(attrs)))

    def close_element(self, tag: str) -> None:
        """Closes the innermost open ``tag`` and what was left open in it, but never the block around a stray end tag."""
        while self.counts[tag]:
            name = self.name[self.open.pop()]
            self.counts[name] -= 1
            if name == tag:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        self.tags += 1
        self.close_element(tag)

    def handle_data(self, data: str) -> None:
        if not self.unseen[self.open[-1]]:
            self.parts.append(data)
            if self.counts["a"]:
                self.linked += len(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i)  # sections such as <![if ...]> are no error

    def updatepos(self, i: int, j: int) -> int:
        return j  # nobody asks for line numbers

    def read(self, html: str) -> PageReader:
        """Reads a whole page. Behind the last ``>`` no tag is complete, so an opened one is left out."""
        last = html.rfind(">") + 1
        rest = _OPENED.search(html, last)
        self.feed(html[: rest.start()] if rest else html)
        self.close()
        self.end_line()
        return self


def smooth(values: np.ndarray) -> np.ndarray:
    """Gaussian mean over neighbouring lines; at the ends over those that exist."""
    kernel = np.exp(-0.5 * (np.arange(-REACH, REACH + 1) / SIGMA) ** 2)
    weight = np.convolve(np.ones(len(values)), kernel)[REACH:-REACH]
    return np.convolve(values, kernel)[REACH:-REACH] / weight


def upper_cluster(values: np.ndarray) -> np.ndarray:
    """Parts values in two clusters by the threshold midway between their means; True for the upper one, or all if equal."""
    threshold, last = values.mean(), None
    while threshold != last and values.min() < threshold <= values.max():
        last, high = threshold, values >= threshold
        threshold = (values[high].mean() + values[~high].mean()) / 2
        if np.array_equal(values >= threshold, high):
            break
    return values >= threshold


def main_lines(page: PageReader) -> list[str]:
    """The lines of the article region."""
    lines = [line for line in page.lines if not page.beside[line[3]]]
    if not lines:
        return []
    texts, tags, linked, elements = zip(*lines)
    length = np.array([len(t) for t in texts], float)
    full = upper_cluster(smooth(length / np.maximum(tags, 1)))

    held = [0.0] * len(page.name)  # text in each element, that of the lower cluster for next to nothing
    for e, size in zip(elements, (length * np.where(full, 1, 1e-6)).tolist()):
        held[e] += size
    for e in range(len(held) - 1, 0, -1):
        held[page.parent[e]] += held[e]
    articles = [e for e, name in enumerate(page.name) if name in ARTICLES and held[e]]
    if articles:
        most = max(held[e] for e in articles)
        region = max(e for e in articles if 2 * held[e] > most)  # the innermost with most of the text
        below = [False] * len(held)
        for e in range(region, len(held)):
            below[e] = e == region or below[page.parent[e]]
        return [t for t, e in zip(texts, elements) if below[e]]

    first, last = np.flatnonzero(full)[[0, -1]].tolist()
    while first and page.name[elements[first - 1]] in ("h1", "h2"):  # headings belong to the text that follows
        first -= 1
    return [texts[k] for k in range(first, last + 1) if linked[k] < 0.8 * length[k]]


def main_text(html: str | None) -> str:
    return "\n\n".join(main_lines(PageReader().read(html))) if html else ""


def _main_texts(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(p.as_py()) for p in pages], pa.string())


def extract(pages: DataFrame, html: str = "html") -> DataFrame:
    """Adds the main text of each page and its number of code points."""
    return pages.withColumn("text", F.arrow_udf(_main_texts, "string")(html)).withColumn("n_chars", F.length("text").cast("long"))


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every stored page."""
    return extract(spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")).select("page_id", "url", "text", "n_chars")


ship_by_value(__name__)
