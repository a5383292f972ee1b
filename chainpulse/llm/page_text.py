"""Main text of web pages, without the template of their site.

Pages of one site repeat their menus, notices and footers word for word. Every block
element's subtree is hashed, and Spark counts on how many pages of its host each hash
stands. Subtrees that recur on several are template and are deleted, whatever the host's size.
Where a page marks an article, that part is exempt: a passage that several articles share is
text. What stands outside of the marked article or main part is left out. What the markup
itself names as a menu, advert, form or comment goes too, unless it holds the article.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StringType

from ..session import write_step

_TAG = re.compile(r"<(?:(!--)|([!?])|(/?)([a-zA-Z][^\s/>]*))")
_ATTRIBUTE = re.compile(r"[\s/]*+([^\s/>=]++)(?:\s*+=\s*+(?:([\"'])|([^\s>]*+)))?+")
#: Elements whose content isn't markup.
_RAW = {"script", "style", "textarea", "title", "noscript", "iframe"}
_EMPTY = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements that don't end a block.
_INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split()) | {"script", "style"}
#: Elements that are never part of the article, and those that aren't outside of it.
_NEVER = set("head nav footer aside button select option menu svg template object canvas audio video".split()) | _RAW
_OUTSIDE = {"header"}
#: Classes, ids and roles of parts that are never the article.
_NAMED = set("sidebar nav navbar navigation breadcrumb breadcrumbs related comment comments replies respond footer site-footer complementary contentinfo".split())
#: Elements and names of parts that go unless the article stands in them, as some sites put whole pages into a form.
_BOXES = {"form", "dialog"}
_NAMED_BOXES = set(
    "ad ads advert advertisement sponsor sponsored promo banner menu cookie cookies cookie-notice cookie-banner consent notice notices popup "
    "modal newsletter subscribe share sharing social masthead site-header login signup widget".split()
)
#: A sibling of the same name ends these.
_ENDED = {"li", "dt", "dd", "tr", "td", "th", "p"}

#: Where a block stands; what is both in a main part and in an article counts as in the article.
_UNMARKED, _MAIN, _ARTICLE = 0, 1, 2
#: Whether a part stays, goes unless it holds the article, or goes.
_STAYS, _BOX, _GOES = 0, 1, 2


class Element:
    """An open element: where its blocks begin, what is left of it, and what its subtree's hash is made of."""

    __slots__ = ("name", "first", "fate", "part", "block", "parts")

    def __init__(self, name: str, first: int, fate: int, part: int, block: int, parts: list[str]):
        self.name, self.first, self.fate, self.part, self.block, self.parts = name, first, fate, part, block, parts


class Page:
    """Text blocks of a page, each with where it stands and whether it is all link, and the subtrees outside of articles.

    Each character is read a fixed number of times, so long pages take time in proportion to their length.
    """

    def __init__(self, source: str):
        self.blocks: list[tuple[str, int, bool]] = []
        self.subtrees: list[tuple[int, int, int]] = []  # hash, first block, end
        self.source, self.line, self.linked = source, [], True
        self.last = {quote: source.rfind(quote) for quote in "\"'"}
        self.open = [Element("", 0, _STAYS, _UNMARKED, 0, [])]
        self.count = Counter()
        at, n = 0, len(source)
        while at < n:
            tag = _TAG.search(source, at)
            end = tag.start() if tag else n
            if end > at:
                self._text(source[at:end])
            if not tag:
                break
            at = tag.end()
            comment, other, closing, name = tag.groups()
            if not name:
                end = source.find("-->" if comment else ">", at)
                at = n if end < 0 else end + (3 if comment else 1)
                continue
            name = name.lower()
            attributes, at = self._attributes(at)
            if closing:
                self._close(name)
            else:
                self._start(name, attributes)
                if name in _RAW:
                    close = re.compile(f"</{name}", re.I).search(source, at)
                    at = close.start() if close else n
        self._pop(1)
        self._end_block()

    def _attributes(self, at: int) -> tuple[dict[str, str], int]:
        """Attributes of the tag whose name ends before ``at``, and where the tag ends."""
        found = {}
        while attribute := _ATTRIBUTE.match(self.source, at):
            name, quote, value = attribute.groups()
            at = attribute.end()
            if quote:
                if self.last[quote] < at:  # the quote isn't closed: its tag ends at the next bracket
                    break
                end = self.source.index(quote, at)
                value, at = self.source[at:end], end + 1
            found.setdefault(name.lower(), value or "")
        end = self.source.find(">", at)
        return found, len(self.source) if end < 0 else end + 1

    def _text(self, text: str) -> None:
        here = self.open[-1]
        if here.fate == _STAYS:
            self.line.append(text)
            self.linked = self.linked and (self.count["a"] > 0 or text.isspace())
        here.parts.append(text)

    def _end_block(self) -> None:
        if self.line:
            text = " ".join(html.unescape("".join(self.line)).split())
            if text:
                self.blocks.append((text, self.open[-1].part, self.linked))
            self.line = []
        self.linked = True

    def _pop(self, depth: int) -> None:
        """Closes elements until ``depth`` are open."""
        while len(self.open) > depth:
            element = self.open[-1]
            if element.name not in _INLINE:
                self._end_block()
                subtree = xxhash.xxh3_64_intdigest("\0".join(element.parts)) - (1 << 63)
                if element.fate == _STAYS and element.part != _ARTICLE and len(self.blocks) > element.first:
                    self.subtrees.append((subtree, element.first, len(self.blocks)))
                self.open[-2].parts.append(f"\1{subtree}")
            self.count[element.name] -= 1
            self.open.pop()

    def _start(self, name: str, attributes: dict[str, str]) -> None:
        if name == "br":
            self.line.append(" ")
        if name in _EMPTY and name != "hr":
            return
        if name not in _INLINE:
            self._end_block()
            block = self.open[-1].block
            if block and self.open[block].name in _ENDED and self.open[block].name in ("p", name):
                self._pop(block)
            if name == "hr":
                return
        outer = self.open[-1]
        part = max(outer.part, {"main": _MAIN, "article": _ARTICLE}.get(name, _UNMARKED))
        fate = _STAYS if outer.fate == _BOX and name in ("main", "article") else outer.fate
        fate = max(fate, self._fate(name, attributes, outer.part))
        inline = name in _INLINE
        parts = outer.parts if inline else []
        parts.append(f"\2{name} {attributes}" if attributes else f"\2{name}")
        self.open.append(Element(name, len(self.blocks), fate, part, outer.block if inline else len(self.open), parts))
        self.count[name] += 1

    @staticmethod
    def _fate(name: str, attributes: dict[str, str], part: int) -> int:
        if name in _NEVER or name in _OUTSIDE and part == _UNMARKED:
            return _GOES
        if attributes and name not in ("html", "body"):
            names = {word for key in ("class", "id", "role") for word in attributes.get(key, "").lower().split()}
            style = attributes.get("style", "").replace(" ", "").lower()
            if names & _NAMED or "hidden" in attributes or attributes.get("aria-hidden") == "true" or "display:none" in style:
                return _GOES
            if names & _NAMED_BOXES and name not in ("main", "article"):
                return _BOX
        return _BOX if name in _BOXES else _STAYS

    def _close(self, name: str) -> None:
        if self.count[name] <= 0:
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].name == name:
                self._pop(depth)
                return
            if name in _INLINE and self.open[depth].name not in _INLINE:
                return

    def text(self, templates: set[int]) -> str:
        """The blocks of the marked article or main part, or of the whole page if none is marked, less the site's template.

        Marked parts that are nothing but links lead to articles elsewhere.
        """
        steps = [0] * (len(self.blocks) + 1)
        for subtree, first, end in self.subtrees:
            if subtree in templates:
                steps[first] += 1
                steps[end] -= 1
        left, inside = [], 0
        for block, step in zip(self.blocks, steps):
            inside += step
            if not inside:
                left.append(block)
        if any(part and not linked for _, part, linked in left):
            left = [block for block in left if block[1]]
        return "\n".join(text for text, _, _ in left)


def host_of(url_col: str) -> "F.Column":
    return F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), "://([^/?#]*)", 1))


def page_templates(pages: DataFrame, least_pages: int = 5) -> DataFrame:
    """``page`` and ``templates``: hashes of its subtrees that stand on at least so many different pages of its host.

    ``pages`` has ``page``, a hash of host and markup, ``host`` and ``html``. Copies of a page count as one page,
    so a page's own text isn't taken for template because the page is listed several times.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, hosts, sources = batch.columns
            found = [{s for s, _, _ in Page(source.as_py() or "").subtrees} for source in sources]
            row = pa.array([i for i, subtrees in enumerate(found) for _ in subtrees], pa.int64())
            yield pa.RecordBatch.from_arrays([keys.take(row), hosts.take(row), pa.array([s for subtrees in found for s in subtrees], pa.int64())], ["page", "site", "subtree"])

    sites = pages.select("page", F.xxhash64("host").alias("site"), "html")
    standing, _ = write_step(sites.mapInArrow(cut, "page bigint, site bigint, subtree bigint").distinct(), "subtrees")
    often, _ = write_step(standing.groupBy("site", "subtree").count().where(F.col("count") >= least_pages).select("site", "subtree"), "recurring")
    return standing.join(often, ["site", "subtree"]).groupBy("page").agg(F.collect_list("subtree").alias("templates"))


def main_text(pages: DataFrame, least_pages: int = 5, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for every row of ``pages``.

    White space within a block becomes one space, and blocks are joined by line breaks in
    page order. Null or empty markup gives an empty text. Repeated rows each get their text and
    count as one page of their site. Other columns are ignored.
    """
    own = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), host_of(url_col).alias("host"))
    own = own.withColumn("page", F.xxhash64("host", "html"))
    templates, _ = write_step(page_templates(own.select("page", "host", "html"), least_pages), "templates")

    def extract(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for sources, known in batches:
            yield pa.array([Page(s.as_py() or "").text(set(t.as_py() or ())) for s, t in zip(sources, known)], kind)

    kind = to_arrow_type(StringType())
    extract.__annotations__ = {"batches": Iterator[tuple[pa.Array, pa.Array]], "return": Iterator[pa.Array]}
    text = F.arrow_udf(extract, returnType="string")("html", "templates")
    found = own.join(templates, "page", "left").select(F.col("page_id").alias(id_col), F.col("url").alias(url_col), text.alias("text"))
    return found.withColumn("n_chars", F.char_length("text").cast("bigint"))
