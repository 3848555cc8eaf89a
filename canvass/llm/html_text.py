"""Main text of web pages by block rules in two passes.

A page is cut into blocks at its block elements. The first pass decides the clear
blocks: page furniture, lists of links and whatever is named an advert or a comment go,
long blocks with the function words of running text stay. In the second pass short or
unclear blocks take the label of the nearest decided block; if none is clearly text, all
of them stay. A page that marks its article is searched only there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Elements whose content is never shown as text.
HIDDEN = {"script", "style", "noscript", "template", "iframe", "object", "svg", "canvas", "head", "title"}
# Elements that hold page furniture, wherever they stand.
FURNITURE = {"nav", "aside", "footer", "form", "button", "select", "textarea", "menu", "dialog"}
# Words in a class or id that mark such an element.
FURNITURE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "sponsor", "sponsored", "promo",
    "nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "sidebar", "footer",
    "cookie", "cookies", "consent", "notice", "popup", "modal", "newsletter", "subscribe",
    "share", "social", "related", "comment", "comments", "disqus", "replies", "login", "search",
}
# Of these, the words that mark any element, an article or a paragraph too.
FOREIGN_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "sponsor", "sponsored", "promo",
    "comment", "comments", "disqus", "replies",
}
ARTICLE = {"article", "main"}
CONTAINERS = HIDDEN | FURNITURE | ARTICLE | {"header", "div", "section", "ul", "ol", "dl", "table", "figure", "body"}
VOID = {"br", "hr", "input", "link", "meta", "source", "track", "embed", "area", "base", "col", "param"}
# Elements that end where the next of their kind begins. A paragraph ends at any block.
UNNESTED = {"li", "dt", "dd", "tr", "td", "th"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
# Frequent function words of English, German, French and Spanish.
STOP_WORDS = set(
    "the of and to in is that it for was on are as with be by this have from or an not "
    "der die das und ist von mit den dem ein eine nicht sich auf für auch als im zu es "
    "le la les et des du un une est que qui dans pour sur pas avec il elle en au ce "
    "el los las y de se del por con no para como más su al lo".split()
)
LONG_WORDS = 10
STOP_DENSITY = 0.2
LINK_DENSITY = 0.5
WORD = re.compile(r"[^\W\d_]+")
# A tag that the end of the page cuts off.
CUT_TAG = re.compile(r"</?[a-zA-Z][^<>]*\Z")


@dataclass
class Block:
    """Text between two block boundaries."""

    text: str
    link_chars: int
    furniture: bool
    article: bool
    listed: bool

    def decided(self) -> bool | None:
        """True if the block is clearly main text, False if clearly not, else None."""
        # In an article a linked heading is text, but a list of links is a menu.
        links = self.link_chars > LINK_DENSITY * len(self.text) and (self.listed or not self.article)
        if self.furniture or links:
            return False
        words = WORD.findall(self.text.lower())
        if len(words) >= LONG_WORDS and sum(w in STOP_WORDS for w in words) >= STOP_DENSITY * len(words):
            return True
        return None


class BlockReader(HTMLParser):
    """Cuts a page into blocks."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, bool, bool, bool]] = [("", False, False, False)]
        self.parts: list[str] = []
        self.link_chars = 0
        self.links = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            _, _, furniture, article = self.open[-1]
            listed = any(tag in ("ul", "ol") for tag, *_ in self.open)
            self.blocks.append(Block(text, self.link_chars, furniture, article, listed))
        self.parts, self.link_chars = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.links += tag == "a"
        if tag in INLINE:
            return
        self.end_block()
        if tag in VOID:
            return
        if self.open[-1][0] == "p" or (tag in UNNESTED and tag == self.open[-1][0]):
            self.open.pop()
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
        named = set(re.split(r"[^a-z]+", names))
        # An article may be named after what it allows, as in "comments-open".
        foreign = tag != "body" and bool((set(names.split()) if tag in ARTICLE else named) & FOREIGN_WORDS)
        if tag in CONTAINERS or foreign:
            _, hidden, furniture, article = self.open[-1]
            furniture = furniture or foreign or tag in FURNITURE or (not article and (tag == "header" or "header" in named))
            furniture = furniture or (tag in CONTAINERS - ARTICLE - {"body"} and bool(named & FURNITURE_WORDS))
            self.open.append((tag, hidden or tag in HIDDEN, furniture, article or tag in ARTICLE))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        if tag in INLINE:
            return
        self.end_block()
        self.links = 0
        places = [i for i, (name, *_) in enumerate(self.open) if name == tag]
        if places:
            del self.open[places[-1] :]

    def handle_data(self, data: str) -> None:
        if not self.open[-1][1]:
            self.parts.append(data)
            if self.links:
                self.link_chars += len(data.strip())


def read_blocks(html: str) -> list[Block]:
    """The visible blocks of a page, in order."""
    reader = BlockReader()
    reader.feed(CUT_TAG.sub("", html))
    reader.close()
    reader.end_block()
    return reader.blocks


def inherited(labels: list[bool | None], default: bool) -> list[bool]:
    """Labels with each None replaced by that of the nearest decided neighbour; of two
    equally near ones, either being True is enough. ``default`` if none is decided."""
    ahead: list[tuple[int, bool] | None] = [None] * len(labels)
    last = None
    for i in reversed(range(len(labels))):
        last = (i, labels[i]) if labels[i] is not None else last
        ahead[i] = last
    result, last = [], None
    for i, label in enumerate(labels):
        last = (i, label) if label is not None else last
        near = [(abs(i - place), not kept) for place, kept in filter(None, (last, ahead[i]))]
        result.append(not min(near)[1] if near else default)
    return result


def main_text(html: str | None) -> str:
    """The main text of a page: its blocks in order, white space made single."""
    blocks = read_blocks(html or "")
    marked = any(b.article for b in blocks)
    if marked:
        blocks = [b for b in blocks if b.article]
        # Furniture within an article says nothing about the short blocks around it.
        blocks = [b for b in blocks if b.decided() is not False]
    labels = [b.decided() for b in blocks]
    if True not in labels:
        # Nothing stands out, as on a page of short paragraphs: all but the furniture is text.
        labels = [label is None for label in labels]
    kept = inherited(labels, default=False)
    return " ".join(b.text for b, keep in zip(blocks, kept, strict=True) if keep)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text``.

    Reads those columns and ``html`` and ignores others. A null or empty page, or one
    without main text, gives an empty text; repeated rows are each returned.
    """

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([main_text(html.as_py()) for html in batch["html"]], pa.string())
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], found], names=["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(texts, "page_id bigint, url string, text string")


def run_html_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each of the ``pages`` of ``folder``: ``page_id``, ``url``,
    ``text`` and its length ``n_chars``."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
