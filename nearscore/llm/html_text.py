"""Main text of web pages: the article without menus, adverts, forms and other furniture.

The standard library's parser streams a page as events, from which come lines: the blocks a
reader would see, each with the number of tags in it.  Prose has much text to a tag, menus
and teasers little, so the ratios are smoothed by a Gaussian along the page, and the parts
of the page that rise above a threshold are its main text.  What elements, roles and class
names say openly is used first: furniture never counts as text, and on a page with
an ``article`` or ``main`` element nothing outside it does.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearscore.llm.common import read_table, text_slices

# Elements that are never part of an article.
FURNITURE = set(
    "head title script style template noscript iframe object svg canvas nav footer aside form button select "
    "textarea dialog menu audio video".split()
)
ROLES = set("navigation banner contentinfo complementary search dialog alertdialog menu menubar toolbar form".split())
# Words in the class or id of an element that name furniture.
FURNITURE_WORDS = set(
    "ad ads adsense advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr "
    "notice notices popup modal overlay nav navbar navigation menu breadcrumb breadcrumbs pagination pager toc sidebar footer "
    "masthead comment comments respond disqus replies share sharing social related recommended newsletter subscribe signup "
    "login search widget widgets".split()
)
# Words that turn such a name into a remark about the page, as in "no-sidebar".
REMARKS = {"has", "with", "no", "without"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements inside a line; all others begin and end one.
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q ruby rb rp rt s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
PAGE = ("html", "body")
# Blocks that hold a part of the page of their own.
SECTIONS = set("article main section div center td".split())
LONG_REFERENCE = re.compile(r"&#[0-9]{9,}")
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# The Gaussian that smooths ratios: its standard deviation, in lines, and how far it reaches.
SIGMA, REACH = 1.0, 3
KERNEL = np.exp(-(np.arange(-REACH, REACH + 1) ** 2) / (2 * SIGMA**2))


def names_furniture(attributes: list[tuple[str, str | None]]) -> bool:
    """Whether the role, class or id of an element says that it is furniture."""
    found = dict(reversed(attributes))
    if (found.get("role") or "").lower() in ROLES:
        return True
    names = [*(found.get("class") or "").split(), found.get("id") or ""]
    for name in names:
        words = {w.lower() for w in WORDS.findall(name)}
        if words & FURNITURE_WORDS and not words & REMARKS:
            return True
    return False


class Lines(HTMLParser):
    """Collects the lines of a page: ``texts``, ``tags`` in each, and the part of the page each lies in.

    A part is an ``article``, else a ``main`` element, else the innermost section around the line.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.texts: list[str] = []
        self.tags: list[int] = []
        self.parts: list[int] = []
        self.articles: set[int] = set()
        self._open: list[tuple[str, bool, int]] = [("", False, 0)]  # name, furniture, part
        self._names: Counter[str] = Counter()
        self._n_parts = 0
        self._pieces: list[str] = []
        self._n_tags = 0

    def _end_line(self) -> None:
        text = " ".join("".join(self._pieces).split())
        if text:
            self.texts.append(text)
            self.tags.append(self._n_tags)
            self.parts.append(self._open[-1][2])
        self._pieces, self._n_tags = [], 0

    def _pop(self, name: str) -> None:
        """Close the innermost open element of this name, and those inside it that were left open."""
        while self._names[name]:
            closed = self._open.pop()[0]
            self._names[closed] -= 1
            if closed == name:
                break

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        inline = tag in INLINE
        if not inline:
            self._end_line()
            if self._open[-1][0] == "p":  # a block ends the paragraph before it
                self._pop("p")
        self._n_tags += 1
        if tag in VOID:
            return
        _, furniture, part = self._open[-1]
        in_article = part in self.articles
        furniture = (
            furniture
            or tag in FURNITURE
            or (tag == "header" and not in_article)
            # An article in an article is a reader's comment on it.
            or (tag == "article" and self._names["article"] > 0)
            or (bool(attrs) and tag not in PAGE and names_furniture(attrs))
        )
        if inline and not furniture:
            return
        if tag in SECTIONS and (not in_article or (tag == "article" and not furniture)):
            self._n_parts += 1
            part = self._n_parts
            if tag in ("article", "main") and not furniture:
                self.articles.add(part)
        self._open.append((tag, furniture, part))
        self._names[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # "/" does not close an element in HTML

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_line()
        self._n_tags += 1
        # A paragraph holds no blocks, so its end cannot close one.
        if tag != "p" or self._open[-1][0] == "p":
            self._pop(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1][1]:
            self._pieces.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i)  # HTML has no marked sections

    def read(self, html: str) -> None:
        """Read a whole page."""
        # Numbers of more than eight digits are no characters, and Python limits how many it reads.
        self.feed(LONG_REFERENCE.sub(lambda m: "&#" + (m[0][2:].lstrip("0") or "0")[:8], html))
        # What is left is text, or markup that never ends and holds no text.
        if self.rawdata[:1] != "<" or self.rawdata == "<":
            self.handle_data(unescape(self.rawdata))
        self._end_line()


def main_text(html: str) -> str:
    """The main text of a page, its lines joined by spaces; empty if it has none."""
    lines = Lines()
    lines.read(html)
    if not lines.texts:
        return ""
    parts = np.array(lines.parts)
    ratios = np.array([len(t) for t in lines.texts]) / np.maximum(lines.tags, 1)
    inside = np.isin(parts, list(lines.articles))
    if inside.any():
        ratios[~inside] = 0
    smooth = np.convolve(np.pad(ratios, REACH), KERNEL / KERNEL.sum(), "valid")
    # Lines above the threshold are text, and so is all of the part that holds them.
    rises = (smooth >= smooth.std()) & (ratios > 0)
    if not rises.any():
        rises = ratios == ratios.max()
    kept = np.isin(parts, parts[rises])
    return " ".join(t for t, keep in zip(lines.texts, kept) if keep)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``page_id, url, html``.

    A null or empty page, and one without text, gives an empty text.  Repeated rows stay
    repeated; null ids and urls stay null.  Extra columns are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for pages in text_slices(batch["html"]):
                texts = [main_text(page.decode("utf-8", "replace")) for page in pages]
                part = batch.slice(at, len(pages))
                at += len(pages)
                sizes = pa.array([len(t) for t in texts], pa.int64())
                yield pa.RecordBatch.from_arrays([part["page_id"], part["url"], pa.array(texts, pa.string()), sizes], ["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return rows.mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all ``pages``."""
    return extract_text(read_table(spark, data_dir, "pages"))
