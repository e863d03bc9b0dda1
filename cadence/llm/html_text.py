"""Main text of web pages by two-pass block rules.

A page is cut into blocks at its block-level tags. The first pass decides what
it can: blocks in menus, forms, notices and other furniture go, and so do blocks
that are mostly links. Of the others those stay for which two of three things speak:
their length, their density of stop words, and an article element around them.
In languages without listed stop words, sentence marks speak in their place.
Short blocks without that stay open. In the second pass each of them takes the
label of the nearest decided blocks around it.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Very frequent words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """a an and are as at be been but by for from had has have he her his i in is it its not of on or she that the their they this to was we were which will with you
    als am auch auf aus bei bin das dass dem den der des die ein eine einem einen einer er es für hat ich im ist mit nach nicht noch oder sich sie sind um und von vor war wie wird zu zum zur
    au aux avec ce ces dans de du elle en est et il ils je la le les leur lui mais ne nous ou par pas plus pour qu que qui sa se ses son sont sur un une vous
    al como con del el ella ellos era esta este fue ha hay las lo los más muy no o para pero por porque se sin sobre su sus también una y ya""".split()
)
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html
    legend li main menu nav ol optgroup option p pre section select summary table tbody td tfoot th thead title tr ul""".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never part of a page's main text.
SILENT_TAGS = frozenset("annotation annotation-xml applet audio button canvas datalist dialog embed form head iframe input map menu nav noembed noframes noscript object script select style svg template textarea title video".split())
FURNITURE_TAGS = frozenset("aside footer header".split())
ARTICLE_TAGS = frozenset("article main".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Words in class, id or role that mark furniture.
FURNITURE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert(?:s|isement|ising)?|alert|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|consent|disqus|foot(?:er)?|gdpr|masthead|menu|modal|nav(?:bar|igation)?"
    r"|newsletter|notice|pagination|popup|promo(?:tion)?|related|repl(?:y|ies)|search|share|sharing|sidebar|social|sponsor(?:ed|s)?|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.I,
)
#: Marks furniture too, but not on a heading or in an article, which have headers of their own.
HEADER_NAME = re.compile(r"(?:^|[\s_-])header(?:$|[\s_-])", re.I)
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
SPACE_RUN = re.compile(r"\s+")
#: A start tag of the key closes an open element of the values.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

#: Letters of scripts that put no spaces between words; two of them count as a word.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
#: A sentence's end, with quotes, brackets and note numbers after it. Thai and Lao write none, so their letters do.
SENTENCE_END = re.compile("(?:[.!?:\u2026\u0589\u061f\u06d4\u0964\u0965\u104b\u1362\u17d4\u3002\uff01\uff0e\uff1a\uff1f\uff61]|[\u0e00-\u0eff])[\\s\\d\"'\u2019\u201c\u201d\u00bb\u00ab\u300d\u300f\uff09)\\[\\]]*$")

SHORT_WORDS = 10
STOP_DENSITY = 0.2
#: A page in one of the listed languages has at least this share of stop words.
LISTED_DENSITY = 0.3
LINK_DENSITY = 0.5


class Block(NamedTuple):
    text: str
    link_chars: int
    place: str  # "article", "furniture" or "open"
    heading: bool


class Region(NamedTuple):
    """An element that tells something about the text in it."""

    parent: int
    kind: str  # "article", "furniture", "named" like furniture, or "page"
    in_article: bool


#: Stands for the region of text that is never shown.
SILENT = -1


def region_places(regions: list[Region], chars: list[int]) -> list[str]:
    """The place of each region's text; ``chars`` is the length of the text right in it.

    A name is weak evidence: layout wrappers are named after a sidebar or a search
    too. It doesn't count on an element with most of the page's text, nor for the
    page's longest article.
    """
    sizes = list(chars)
    for at in range(len(regions) - 1, 0, -1):
        sizes[regions[at].parent] += sizes[at]
    longest = max((size for size, region in zip(sizes, regions) if region.kind == "article"), default=0)
    places, by_name = ["open"], [False]  # by_name: furniture for no other reason than a name
    for at, (parent, kind, _) in enumerate(regions[1:], 1):
        place, weak = places[parent], by_name[parent]
        if kind == "furniture":
            place, weak = "furniture", False
        elif kind == "named" and place != "furniture" and 2 * sizes[at] <= sizes[0]:
            place, weak = "furniture", True
        elif kind == "article" and (place != "furniture" or weak and sizes[at] == longest):
            place, weak = "article", False
        places.append(place)
        by_name.append(weak)
    return places


class Blocks(HTMLParser):
    """Cuts a page into blocks of text with the facts that the rules need."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[str, int, int, bool]] = []  # text, characters in links, region, whether a heading
        self.regions = [Region(0, "page", False)]
        self.stack: list[tuple[str, int]] = []  # open elements with their region
        self.parts: list[str] = []
        self.link_chars = self.links = 0

    @property
    def region(self) -> int:
        return self.stack[-1][1] if self.stack else 0

    @property
    def blocks(self) -> list[Block]:
        chars = [0] * len(self.regions)
        for text, _, region, _ in self.found:
            chars[region] += len(text)
        places = region_places(self.regions, chars)
        return [Block(text, link_chars, places[region], heading) for text, link_chars, region, heading in self.found]

    def end_block(self) -> None:
        if self.parts:
            text = SPACE_RUN.sub(" ", "".join(self.parts)).strip()
            if text:
                element = next((tag for tag, _ in reversed(self.stack) if tag in BLOCK_TAGS), "")
                self.found.append((text, self.link_chars, self.region, element in HEADING_TAGS))
            self.parts, self.link_chars = [], 0

    def _move(self, region: int) -> None:
        """End the block where the text goes on in another part of the page."""
        if region != self.region and SILENT not in (region, self.region):
            self.end_block()

    def _close(self, tags: Iterable[str], within: Iterable[str] = ()) -> None:
        for at in range(len(self.stack) - 1, -1, -1):
            if self.stack[at][0] in tags:
                self._move(self.stack[at - 1][1] if at else 0)
                self.links -= sum(tag == "a" for tag, _ in self.stack[at:])
                del self.stack[at:]
                return
            if self.stack[at][0] in within:
                return

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            self._close({"p"}, BLOCK_TAGS - {"p"})
            if tag in CLOSES:
                self._close(CLOSES[tag], {"ul", "ol", "dl", "table", "select"})
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID_TAGS:
            return
        region = self.region
        values = {name: value or "" for name, value in attributes}
        hidden = "hidden" in values or values.get("aria-hidden", "").lower() == "true" or HIDDEN.search(values.get("style", ""))
        if region == SILENT or tag in SILENT_TAGS or hidden:
            region = SILENT
        elif kind := self._kind(tag, " ".join(values.get(name, "") for name in ("class", "id", "role"))):
            self.regions.append(Region(region, kind, kind == "article" or self.regions[region].in_article))
            region = len(self.regions) - 1
        self._move(region)
        self.links += tag == "a"
        self.stack.append((tag, region))

    def _kind(self, tag: str, names: str) -> str | None:
        """What an element tells about its text, by its tag and its names."""
        in_article = self.regions[self.region].in_article
        if tag in FURNITURE_TAGS and not (tag == "header" and in_article):
            return "furniture"
        if names.strip() and tag not in ("html", "body"):
            if FURNITURE_NAME.search(names) or tag not in HEADING_TAGS and not in_article and HEADER_NAME.search(names):
                return "named"
        return "article" if tag in ARTICLE_TAGS else None

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        self._close({tag}, {"table"} if tag in ("p", "li") else ())

    def handle_data(self, data: str) -> None:
        if self.region != SILENT:
            self.parts.append(data)
            if self.links:
                self.link_chars += len(data)


def word_counts(text: str) -> tuple[int, int]:
    """Number of words and of stop words."""
    words = text.split()
    unspaced = 0 if text.isascii() else len(UNSPACED.findall(text))
    return len(words) + unspaced // 2, sum(word.strip(".,;:!?\"'()").lower() in STOP_WORDS for word in words)


def mostly_links(block: Block) -> bool:
    """Whether links make up most of a block. In articles, whole sentences in links are text: references, say."""
    return block.link_chars > LINK_DENSITY * len(block.text) and not (block.place == "article" and SENTENCE_END.search(block.text))


def first_labels(blocks: list[Block]) -> list[bool | None]:
    """Whether each block is main text, or None where only its neighbours can tell."""
    judged = {at: word_counts(block.text) for at, block in enumerate(blocks) if block.place != "furniture" and not mostly_links(block)}
    listed = sum(stops for _, stops in judged.values()) >= LISTED_DENSITY * sum(words for words, _ in judged.values())
    labels: list[bool | None] = []
    for at, block in enumerate(blocks):
        if at not in judged:
            labels.append(None if block.heading and block.place != "furniture" else False)
            continue
        words, stops = judged[at]
        long = words >= SHORT_WORDS
        fluent = stops >= STOP_DENSITY * words or not listed and bool(SENTENCE_END.search(block.text))
        labels.append(True if long + fluent + (block.place == "article") >= 2 else False if long else None)
    return labels


def settled(labels: list[bool | None]) -> list[bool]:
    """The labels with each open one taken from the nearest decided ones around it.

    Where nothing is main text for sure, the open blocks are all there is, and stay.
    """
    if True not in labels:
        return [label is None for label in labels]
    before: list[tuple[int, bool | None]] = []
    last = (-1, None)
    for at, label in enumerate(labels):
        last = (at, label) if label is not None else last
        before.append(last)
    after = (len(labels), None)
    found = []
    for at in range(len(labels) - 1, -1, -1):
        if labels[at] is not None:
            after = (at, labels[at])
        near, far = sorted((before[at], after), key=lambda found: (found[1] is None, abs(found[0] - at), not found[1]))
        found.append(bool(near[1] if near[1] is not None else far[1]))
    return found[::-1]


def main_text(html: str) -> str:
    """The page's main text: its blocks in order, two line breaks between them."""
    parser = Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    blocks = parser.blocks
    labels = first_labels(blocks)
    inside = [at for at, block in enumerate(blocks) if block.place == "article"]
    for at, label in zip(inside, settled([labels[at] for at in inside])):  # what stands beside an article says little about its short blocks
        labels[at] = label
    return "\n\n".join(block.text for block, label in zip(blocks, settled(labels)) if label)


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the main text of each page in place of its HTML.

    Character references are decoded and white space inside a block becomes one
    space. A null or empty page gives an empty text. Other columns, nulls and
    repeated rows pass through; a column that already has the name ``text_col`` is
    replaced. Pages are handled alone, without a shuffle.
    """
    others = [c for c in pages.columns if c not in (html_col, text_col)]

    def extracted(batches):
        for batch in batches:
            for row in range(0, len(batch), 128):
                part = batch.slice(row, 128)
                texts = [main_text(html.as_py() or "") for html in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string())], ["others", text_col])

    packed = pages.select(F.struct(F.lit(0).alias("_"), *(F.col(f"`{c}`") for c in others)).alias("others"), F.col(html_col))
    kind = packed.schema["others"].dataType.simpleString()
    return packed.mapInArrow(extracted, f"others {kind}, `{text_col}` string").select(*(F.col("others")[c].alias(c) for c in others), F.col(text_col))
