"""The main text of web pages, as the page region with the highest score.

Words score positive and tags negative, so that running text wins over menus and
link lists. How much each kind counts is learnt from pages that mark their
article themselves. One scan over a page's blocks finds the best contiguous
region; what stands in it but is no article text, such as adverts and forms, is
left out.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.llm.common import saved, text_blocks

BLOCKS = frozenset("address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
INLINE = frozenset("a abbr b br cite code em font i img ins kbd label mark q s small span strike strong sub sup time tt u var".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never part of an article.
NEVER_TEXT = frozenset("audio button canvas head iframe label legend noscript object option script select style svg template textarea title video".split())
#: Elements whose text is no part of an article unless they are wrapped around it.
FURNITURE = frozenset("aside dialog footer form menu nav".split())
ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu menubar".split())
#: Class names and ids of such elements, alone or as the last part of a name ("right-sidebar").
FURNITURE_NAMES = frozenset("adsense advert advertisement advertising breadcrumb breadcrumbs consent disqus footer modal nav navbar navigation newsletter popup sidebar signup subscribe toolbar".split())
#: Words that also occur in names of text ("share-price"). They only count beside each other, FURNITURE_NAMES and PLACE_NAMES.
AMBIGUOUS_NAMES = frozenset("ad ads banner comment comments cookie cookies menu notice notices promo promos related replies share sharing social sponsor sponsored widget widgets".split())
#: Words that say where an element stands or how it is built, and nothing about its text.
PLACE_NAMES = frozenset("area article articles bar block body bottom box btn button buttons center column container content entry fixed form global group header icons inner items large left link links list main media mobile outer page panel post posts primary right row secondary section site slot small sticky stories story top unit wrap wrapper".split())
#: Names of discussions: often longer than the article, but never wrapped around it.
DISCUSSION = re.compile(r"(?:^|\s)(?:comments?|replies|disqus\w*|comments?-(?:area|list|section|thread))(?:$|\s)", re.I)
#: What becomes of an element's text.
KEPT, LOOKS_LEFT_OUT, LEFT_OUT = range(3)

#: Weights where no page marks its article.
DEFAULT_WORD, DEFAULT_LINKED, DEFAULT_TAG = 1.0, 0.1, -1.0
#: Block elements around a text that are told apart when a region is completed.
LEVELS = 6
_HUMP = re.compile(r"(?<=[a-z0-9])(?=[A-Z])")
_GAP = re.compile(r"[_\W\d]+")


class Block:
    """One block's text, its number of words of each kind, and the tags since the last block."""

    __slots__ = ("article", "around", "outside", "parts", "tags", "words")

    def __init__(self):
        self.parts: list[str] = []
        self.words, self.tags, self.outside = Counter(), Counter(), Counter()
        self.article = False
        self.around: list[tuple[str, int]] = []  # tags and numbers of the block elements around it, innermost first

    def mostly_links(self) -> bool:
        return 2 * sum(n for kind, n in self.words.items() if kind.endswith(" linked")) > self.words.total()


@lru_cache(4096)
def names_furniture(names: str) -> bool:
    """Whether one of an element's class names says that it is no article text.

    Names count as a whole: "share-buttons" does, "share-price" does not.
    """
    for name in names.split():
        parts = [x for x in _GAP.split(name.lower()) if x]
        if parts and parts[0] not in ("has", "no", "with"):
            known = all(x in FURNITURE_NAMES or x in AMBIGUOUS_NAMES or x in PLACE_NAMES for x in parts)
            if parts[-1] in FURNITURE_NAMES or known and not PLACE_NAMES.issuperset(parts):
                return True
    return False


def verdict(tag: str, attrs: list[tuple[str, str | None]], in_article: bool) -> int:
    """What an element's own tag, role and names say about its text."""
    if tag in NEVER_TEXT:
        return LEFT_OUT
    looks = tag in FURNITURE or tag == "header" and not in_article
    if attrs:
        named = dict(attrs)
        if "hidden" in named:
            return LEFT_OUT
        looks = looks or named.get("role") in ROLES
        if tag not in ("html", "body", "main", "article"):
            names = [_HUMP.sub("-", named[x]) for x in ("class", "id") if named.get(x)]
            if any(map(DISCUSSION.search, names)):
                return LEFT_OUT
            looks = looks or any(map(names_furniture, names))
    return LOOKS_LEFT_OUT if looks else KEPT


class PageParser(HTMLParser):
    """Collects a page's blocks; text that is never part of an article only counts as words outside.

    ``wrappers`` are the numbers of elements that stay, whatever they look like.
    """

    def __init__(self, wrappers: frozenset[int] = frozenset()):
        super().__init__(convert_charrefs=True)
        self.blocks = [Block()]
        self._open: list[tuple[str, int, bool, bool, int]] = []  # tag, what becomes of its text, in an article, in a main element, number
        self._open_tags = Counter()
        self._open_blocks: list[tuple[str, int]] = []
        self._opened = 0
        self._wrappers = wrappers
        self._words = self._kept_words = 0  # outside links
        self._begun: dict[int, int] = {}  # words before each element that may hold the article or be it
        self._ended: list[tuple[str, int, int, int]] = []  # their tag, number, last number inside, words

    def _state(self) -> tuple[int, bool, bool]:
        return self._open[-1][1:4] if self._open else (KEPT, False, False)

    def wrapped_around_text(self) -> frozenset[int]:
        """Elements that look like furniture but hold the article, or most of the page's words.

        The longest ``main`` element, or else the longest ``article``, is taken
        for the article, unless it has fewer words than all that stays anyway
        (a teaser in a sidebar) or a tenth of those of the element beside it.
        """
        self._leave(0)
        marked = max((x for x in self._ended if x[0] in ("main", "article")), key=lambda x: (x[0] == "main", x[3]), default=None)
        found = []
        for tag, first, last, words in self._ended:
            if tag in ("main", "article") or first == last:
                continue
            holds = marked is not None and first < marked[1] <= last
            most = 2 * words > self._words and (marked is None or holds or 10 * marked[3] < words)
            if most or holds and (marked[0] == "main" or marked[3] >= self._kept_words):
                found.append(first)
        return frozenset(found)

    def _leave(self, at: int) -> None:
        for tag, _, _, _, number in self._open[at:]:
            self._open_tags[tag] -= 1
            if number in self._begun:
                self._ended.append((tag, number, self._opened, self._words - self._begun.pop(number)))
        if self._open[at:]:
            while self._open_blocks and self._open_blocks[-1][1] >= self._open[at][4]:
                self._open_blocks.pop()
        del self._open[at:]

    def _next(self) -> None:
        if self.blocks[-1].parts:
            self.blocks.append(Block())

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._next()
            if any(x[0] == "p" for x in self._open[-8:]):
                self._close("p")
        out, article, main = self._state()
        kind = tag if tag in BLOCKS or tag in INLINE else "other"
        (self.blocks[-1].outside if out else self.blocks[-1].tags)["tag " + kind] += 1
        if tag == "br" and not out:
            self.blocks[-1].parts.append(" ")
        if tag in EMPTY:
            return
        self._opened += 1
        if out != LEFT_OUT:
            own = verdict(tag, attrs, article or main)
            if own == LOOKS_LEFT_OUT or tag in ("main", "article"):
                self._begun[self._opened] = self._words
            if own == LEFT_OUT or self._opened not in self._wrappers:
                out = max(out, own)
        self._open.append((tag, out, article or tag == "article", main or tag == "main", self._opened))
        self._open_tags[tag] += 1
        if tag in BLOCKS:
            self._open_blocks.append((tag, self._opened))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def _close(self, tag: str) -> None:
        if not self._open_tags[tag]:
            return
        for at in range(len(self._open) - 1, -1, -1):
            if self._open[at][0] == tag:
                self._leave(at)
                return

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._next()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        out, article, main = self._state()
        words = len(data.split())
        if not words and (out or not self.blocks[-1].parts):
            return
        around = self._open_blocks[: -LEVELS - 1 : -1]
        inside = around[0][0] if around else "body"
        linked = any(x[0] == "a" for x in self._open[-4:])
        kind = f"word {inside}" + " linked" * linked
        if not linked and out != LEFT_OUT:
            self._words += words
            self._kept_words += 0 if out else words
        block = self.blocks[-1]
        if out:
            block.outside[kind] += words
            return
        block.around = block.around or around
        block.parts.append(data)
        block.words[kind] += words
        block.article = article


def parse(html: str) -> list[Block]:
    last = html.rfind("<")
    if last >= 0 and ">" not in html[last:] and html[last + 1 : last + 2].isalpha():
        html = html[:last]  # a tag that the page's end cuts off
    parser = PageParser()
    parser.feed(html)
    parser.close()
    wrappers = parser.wrapped_around_text()
    if wrappers:
        parser = PageParser(wrappers)
        parser.feed(html)
        parser.close()
    return parser.blocks


def completed(blocks: list[Block], begin: int, end: int) -> tuple[int, int]:
    """A region with the neighbouring blocks of the element that holds most of its words.

    Titles and short last lines score too little to enter a region by
    themselves. Lists of links end it, and so does anything but headings and
    paragraphs where the words stand in the page's body itself.
    """
    held = Counter()
    for block in blocks[begin:end]:
        if block.around:
            own = block.around[0][0] in ("td", "body") or len(block.around) == 1
            held[block.around[0 if own else 1]] += block.words.total()
    if not held:
        return begin, end
    holder = held.most_common(1)[0][0]

    def belongs(block: Block) -> bool:
        if block.mostly_links() or holder not in block.around:
            return False
        return holder[0] != "body" or block.around[1:2] == [holder] and re.fullmatch("h[1-6]|p", block.around[0][0]) is not None

    while begin and belongs(blocks[begin - 1]):
        begin -= 1
    while end < len(blocks) and belongs(blocks[end]):
        end += 1
    return begin, end


def best_region(scores: list[float]) -> tuple[int, int]:
    """Begin and end of the contiguous run with the highest positive sum, the first of equal ones; empty if there is none."""
    best, total, begin = (0.0, 0, 0), 0.0, 0
    for at, score in enumerate(scores):
        if total <= 0:
            total, begin = 0.0, at
        total += score
        if total > best[0]:
            best = (total, begin, at + 1)
    return best[1:]


def block_score(block: Block, weights: dict[str, float]) -> float:
    words = sum(n * weights.get(kind, DEFAULT_LINKED if kind.endswith(" linked") else DEFAULT_WORD) for kind, n in block.words.items())
    return words + sum(n * weights.get(kind, DEFAULT_TAG) for kind, n in block.tags.items())


def main_text(html: str, weights: dict[str, float]) -> str:
    """Blocks of the region with the highest score, one a line, in page order; the first of equal regions wins.

    Where tags outweigh all words, as in an article of one short line, the
    region is the block with the highest score that is no list of links.
    """
    blocks = parse(html)
    scores = [block_score(x, weights) for x in blocks]
    begin, end = best_region(scores)
    if begin == end:
        own = [i for i, x in enumerate(blocks) if x.words.total() and not x.mostly_links()]
        if not own:
            return ""
        begin = max(own, key=scores.__getitem__)
        end = begin + 1
    begin, end = completed(blocks, begin, end)
    lines = (" ".join("".join(x.parts).split()) for x in blocks[begin:end])
    return "\n".join(x for x in lines if x)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        inside, outside = Counter(), Counter()
        for html in batch.column("html").to_pylist():
            blocks = parse(html or "")
            if any(x.article for x in blocks):
                for x in blocks:
                    for found in (x.words, x.tags):
                        (inside if x.article else outside).update(found)
                    outside.update(x.outside)
        kinds = sorted(inside.keys() | outside.keys())
        yield pa.record_batch([pa.array(kinds, pa.string()), pa.array([inside[x] for x in kinds], pa.int64()), pa.array([outside[x] for x in kinds], pa.int64())], ["kind", "inside", "outside"])


def fit_weights(pages: DataFrame) -> dict[str, float]:
    """Weights of words and tags from all pages with an ``article`` element.

    A kind of word counts more, the likelier it stands in an article; a kind of
    tag costs more, the likelier it stands outside. The result has at most one
    entry for each HTML element and kind, whatever the number of pages.
    """
    counted = pages.select("html").mapInArrow(_count, "kind string, inside long, outside long").groupBy("kind").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside"))
    weights = {}
    for kind, inside, outside in saved(counted, "page-counts").collect():
        odds = log((inside + 1) / (outside + 1))
        weights[kind] = min(max(0.5 + odds / 4, 0.1), 2.0) if kind.startswith("word") else max(min(-0.5 + odds / 4, -0.1), -4.0)
    return weights


def _extract(weights: dict[str, float]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, pages in text_blocks(batch.column("html")):
                texts = [main_text(x, weights) for x in pages.to_pylist()]
                ids, urls = (batch.column(x).slice(first, len(pages)) for x in ("page_id", "url"))
                yield pa.record_batch([ids, urls, pa.array(texts, pa.string())], ["page_id", "url", "text"])
    return run


def extracted(pages: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """The main text of each page: ``page_id``, ``url`` and ``text``.

    ``pages`` needs these and ``html``; other columns are ignored. Without
    ``weights``, they are learnt from ``pages``. A null or empty html, and a
    page without words, give an empty text. Repeated rows are returned each.
    """
    weights = fit_weights(pages) if weights is None else weights
    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(_extract(weights), "page_id long, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all pages, with its number of characters."""
    return extracted(spark.read.parquet(f"{folder}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
