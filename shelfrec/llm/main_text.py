"""Main text of web pages by two passes of rules over text blocks.

The first pass decides each block by the share of its text in links, its length
and the share of common words: running text is good, link lists are bad, and
what is too short or unusual stays open. Text that is long enough is running text
in any language. In the second pass, an open block takes the label of the nearest
decided blocks before and after it; only where both are bad, it is bad too. Elements that can't hold article
text, such as menus and scripts, never become blocks.

Forms and elements whose class, id or role names another part of a page, such as
a sidebar, are left out too, unless they hold the article: layouts often name
their parts in an element around everything.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import accumulate, count

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrec.llm.quality_rules import WORD_LIST
from shelfrec.session import ship_package
from shelfrec.sources.tables import read_table

# Elements whose content is never article text.
LEFT_OUT = frozenset(
    "aside button canvas dialog footer head iframe menu nav noscript object script select style svg template "
    "textarea title".split()
)
# Elements that end the text block before them.
BLOCKS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 "
    "header hr html li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Words of class, id and role that mark other parts of a page.
OTHER_PARTS = frozenset(
    "ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disclaimer disqus footer masthead menu nav navbar navigation newsletter notice popup "
    "promo related replies respond search share sharing sidebar social sponsor sponsored subscribe widget".split()
)
MAX_LINK_SHARE = 0.5
MIN_WORDS = 10
MIN_COMMON_SHARE = 0.1
# running text whatever its words are, also in scripts without spaces
MIN_CHARS = 80
COMMON = frozenset(WORD_LIST)


ARTICLES = ("article", "main")
REPLIES = frozenset("comment comments disqus replies respond".split())
# How many times the unmarked text a part without title must have to hold the article.
TIMES_OTHERS, TIMES_REPLIES = 4, 20
# Start tags that end an open element, with the elements that shield it.
LISTS, TABLE_PARTS = ("ol", "ul", "menu"), ("caption", "tbody", "td", "tfoot", "th", "thead", "tr")
ENDED_BY = {
    "li": (("li",), LISTS), "dd": (("dd", "dt"), ("dl",)), "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th", "caption"), ()), "th": (("td", "th", "caption"), ()), "tr": (("tr", "caption"), ()),
    "tbody": (TABLE_PARTS, ()), "thead": (TABLE_PARTS, ()), "tfoot": (TABLE_PARTS, ()),
}
CELLS = ("caption", "table", "td", "th")


@dataclass(eq=False)
class Part:
    """What a mark in class, id or role sets apart: one element, or neighbours of the same mark.

    The page itself is the part that has no outer one.
    """

    outer: Part | None
    replies: bool = False
    articles: int = 0
    titled: bool = False
    has_article: bool = False
    # whether article elements inside are only comments or teasers
    has_cards: bool = False
    in_text: bool = False
    size: int = 0
    own: list[int] = field(default_factory=lambda: [0, 0])
    inner: dict[str, Part] = field(default_factory=dict)

    def times(self) -> int:
        """How many times the text outside all marks this part must have to hold the article."""
        if self.titled or self.articles == 1:
            return 1
        return TIMES_REPLIES if self.replies else TIMES_OTHERS

    def order(self) -> tuple[bool, float]:
        """Parts that are more likely to hold the article come first."""
        return self.times() == TIMES_REPLIES, -self.size / self.times()


@dataclass
class Block:
    part: Part
    article: Part | None
    parts: list[str] = field(default_factory=list)
    link_chars: int = 0

    @property
    def text(self) -> str:
        return " ".join("".join(self.parts).split())

    @property
    def in_article(self) -> bool:
        return self.article is not None and not self.article.has_cards


@dataclass
class Element:
    """An open element: its part, the part that its outermost article began in, and whether it is left out."""

    tag: str
    part: Part
    article: Part | None
    left_out: bool
    labels: bool = False


class BlockParser(HTMLParser):
    """Collects the text blocks of a page, however badly its elements are nested.

    Elements without an end tag end where HTML ends them: a paragraph at the next
    block, an item at the next item, and all of them with their parent.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.page = Part(None)
        self.marked = [self.page]
        self.open = [Element("", self.page, None, False)]
        self.places: dict[str, list[int]] = {}
        self.blocks = [Block(self.page, None)]
        self.links = 0

    def _end_block(self) -> None:
        now = self.open[-1]
        if self.blocks[-1].parts:
            self.blocks.append(Block(now.part, now.article))
        else:
            self.blocks[-1].part, self.blocks[-1].article = now.part, now.article

    def _place(self, tags: tuple[str, ...]) -> int:
        """Where the innermost open element of these tags stands; 0 if there is none."""
        return max((self.places[tag][-1] for tag in tags if self.places.get(tag)), default=0)

    def _close(self, place: int) -> None:
        """End the element at a place and all inside it."""
        changed = False
        while len(self.open) > place:
            element = self.open.pop()
            self.places[element.tag].pop()
            changed |= element.labels
        if changed:
            self._end_block()

    def _end_before(self, tag: str) -> None:
        """End the elements that a start tag ends."""
        if tag in ENDED_BY:
            ended, shields = ENDED_BY[tag]
            shield = self._place(("table",) if tag in TABLE_PARTS else (*shields, *CELLS))
            # the outermost of several, as a row ends with its section
            places = [self.places[t][-1] for t in ended if self.places.get(t) and self.places[t][-1] > shield]
            if places:
                self._close(min(places))
        if (tag in BLOCKS or tag in ("aside", "dialog", "footer", "form", "menu", "nav")) and (place := self._place(("p",))) > self._place(CELLS):
            self._close(place)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._end_before(tag)
        now = self.open[-1]
        if tag in VOID:
            if not now.left_out:
                if tag == "br":
                    self.blocks[-1].parts.append(" ")
                elif tag in BLOCKS:
                    self._end_block()
            return
        element = Element(tag, now.part, now.article, now.left_out)
        self.places.setdefault(tag, []).append(len(self.open))
        self.open.append(element)
        if now.left_out:
            return
        if tag in LEFT_OUT or (tag == "header" and not now.article):
            element.left_out = element.labels = True
            self._end_block()
            return
        names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        words = OTHER_PARTS.intersection(re.split(r"[^a-z]+", names.lower()))
        if tag == "form" or (words and tag not in ("html", "body")):
            mark = next((name for name in names.lower().split() if words.intersection(re.split(r"[^a-z]+", name))), "")
            if mark not in now.part.inner:
                now.part.inner[mark] = Part(now.part, not REPLIES.isdisjoint(words))
                self.marked.append(now.part.inner[mark])
            element.part = now.part.inner[mark]
            element.part.articles += tag in ARTICLES
            element.labels = True
        if tag in ARTICLES:
            element.article = now.article or element.part
            element.part.has_article = True
        if tag in ("h1", "main"):
            element.part.titled = True
        if tag == "a":
            self.links = 1
        if tag in BLOCKS or element.labels:
            self._end_block()

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br" or tag in BLOCKS:
            self.handle_starttag(tag, attrs)
            if tag not in VOID:
                self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        left_out = self.open[-1].left_out
        place = self._place((tag,))
        if tag in ("table", *TABLE_PARTS):
            inside = place >= self._place(("table",))
        else:
            inside = place > self._place(CELLS)
        if place and inside:
            self._close(place)
        if left_out:
            return
        if tag == "a":
            self.links = 0
        if tag in BLOCKS:
            self._end_block()

    def handle_data(self, data: str) -> None:
        if not self.open[-1].left_out:
            self.blocks[-1].parts.append(data)
            if self.links:
                self.blocks[-1].link_chars += len(data.strip())


def find_article(marked: list[Part], blocks: list[tuple[Block, str]]) -> None:
    """Set in_text of the page and of the marked parts that hold its article.

    A part holds the article if it has more text than there is outside all marks.
    Parts without the page's title, such as long lists of related pages, need
    several times as much, and readers' comments many times.
    """
    page = marked[0]
    for part in reversed(marked[1:]):
        part.outer.titled |= part.titled
        part.outer.has_article |= part.has_article and part.times() == 1
    for part in marked[1:]:
        part.has_cards = part.outer.has_cards or part.times() > 1
    for block, text in blocks:
        if block.link_chars <= MAX_LINK_SHARE * len(text):
            block.part.own[block.in_article] += len(text) - block.link_chars
    for part in reversed(marked):
        part.size += sum(part.own)
        if part.outer:
            part.outer.size += part.size
    page.in_text = True
    outside, inside = page.own
    numbers = count()
    waiting = [(part.order(), next(numbers), part) for part in page.inner.values()]
    heapq.heapify(waiting)
    while waiting:
        part = heapq.heappop(waiting)[-1]
        # beside an article element, text outside of any doesn't count
        rest = inside if part.titled and part.has_article else outside + inside
        if part.size > part.times() * rest:
            part.in_text = True
            outside, inside = outside + part.own[0], inside + part.own[1]
            for inner in part.inner.values():
                heapq.heappush(waiting, (inner.order(), next(numbers), inner))


def decide(text: str, link_chars: int) -> bool | None:
    """Whether a block is good by itself; None if that stays open."""
    if link_chars > MAX_LINK_SHARE * len(text):
        return False
    words = text.lower().split()
    common = len(words) >= MIN_WORDS and sum(word in COMMON for word in words) >= MIN_COMMON_SHARE * len(words)
    return True if common or len(text) >= MIN_CHARS else None


def inherit(labels: list[bool | None], edge: bool = True) -> list[bool]:
    """Give open blocks the labels of the nearest decided ones, before and after: good if either is.

    ``edge`` is the label of what lies before the first and after the last block.
    """
    def nearest(own_labels: Iterable[bool | None]) -> list[bool]:
        return list(accumulate(own_labels, lambda last, own: last if own is None else own, initial=edge))[1:]

    return [before or after for before, after in zip(nearest(labels), nearest(labels[::-1])[::-1], strict=True)]


def labelled(blocks: list[tuple[Block, str]]) -> list[bool]:
    """Which blocks are text of the article."""
    labels = [decide(text, block.link_chars) for block, text in blocks]
    linked = [False, *(label is False for label in labels), False]
    # a single linked line within an article tells nothing about the text around it
    telling = [None if block.in_article and alone else label for (block, _), label, alone in zip(
        blocks, labels, (now and not before and not after for before, now, after in zip(linked, linked[1:], linked[2:])),
        strict=True)]
    # without any running text, open blocks are all the text there is
    goods = inherit(telling) if True in telling else [True] * len(telling)
    return [good and label is not False for good, label in zip(goods, labels, strict=True)]


def main_text(html: str) -> str:
    """The article's blocks in page order, joined by an empty line."""
    parser = BlockParser()
    # comments and tags that never end are text; the parser would look for each one's end
    for begin, end in (("<!--", "-->"), ("<", ">")):
        ended = html.rfind(end) + 1
        html = html[:ended] + html[ended:].replace(begin, begin.replace("<", "&lt;"))
    parser.feed(html)
    parser.close()
    blocks = [(block, text) for block in parser.blocks if (text := block.text)]
    find_article(parser.marked, blocks)
    blocks = [(block, text) for block, text in blocks if block.part.in_text]
    if any(block.in_article for block, _ in blocks):
        blocks = [(block, text) for block, text in blocks if block.in_article]
    good = labelled(blocks)
    return "\n\n".join(text for (_, text), keep in zip(blocks, good, strict=True) if keep)


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html.as_py() or "") for html in batch["html"]]
        yield pa.record_batch([batch["page_id"], batch["url"], pa.array(texts, pa.string())],
                              ["page_id", "url", "text"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of ``pages`` (page_id, url, html): page_id, url, text, n_chars.

    A null or empty page has an empty text. Every row is read on its own, so null
    and repeated ids don't matter.
    """
    ship_package(pages.sparkSession)
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                         F.col("html").cast("string").alias("html"))
    texts = pages.mapInArrow(_extracted, "page_id long, url string, text string")
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of the whole pages table."""
    return extract_main_text(read_table(spark, sf_dir, "pages"))
