"""Main text of web pages, without what a site repeats on its pages.

Each page is parsed once into blocks of text, and each block gets the hash of
the smallest subtree around it. Spark counts on how many pages of its host each
subtree occurs, and those that recur are deleted. A larger subtree recurs only
where all the small ones in it do, so these find it as well. Articles of a site
share headings and passages too, so inside them only text that most pages of
the host have is a template, and a heading never is. Elements that are never
part of an article (menus, footers, forms, adverts and the like) also go by
their tag, class or role, however rare they are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.llm.record_batches import small
from cartwise.llm.scratch import Scratch

#: The start of a comment, a declaration, or a tag. Quotes count only behind an equals sign.
_TAG = re.compile(r"<(?:!--|[!?][^>]*>|(/?)([a-zA-Z][\w:-]*)((?:[^>=]+|=\s*(?:\"[^\"]*\"|'[^']*')?)*+)>)")
_MARKED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript template iframe xmp".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
#: Elements that end an open paragraph or item of their kind.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
#: Elements that are no article text, and words in class, id or role that say the same,
#: alone or with words that only say which part it is: "share-button", but not "search-results-study".
LEFT_OUT = frozenset("nav footer aside form button select dialog menu svg head object".split())
LEFT_OUT_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer form login menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related search share sidebar social sponsored subscribe toolbar widget".split()
)
PART_WORDS = frozenset(
    "area bar block body bottom box button buttons card container content footer header icon icons inner item items left "
    "link links list main menu outer overlay panel posts right section site slot text thread title top unit wrap wrapper".split()
)
MAIN = frozenset(("article", "main"))
#: Elements whose class or id describes the whole page or article, such as "no-sidebar" or "comments-open".
WHOLE = MAIN | {"html", "body"}
#: All that a head can hold besides RAW; anything else ends it, as its end tag may be omitted.
IN_HEAD = frozenset("base link meta".split())
#: Parts of an article that count only with what is around them: "Yes", "12" or "Ingredients" recurs in many articles.
PARTS = frozenset("li dt dd tr td th h1 h2 h3 h4 h5 h6".split())


@dataclass
class _Element:
    tag: str
    left_out: bool
    in_main: bool
    is_part: bool
    first_block: int


@dataclass
class Block:
    text: str
    in_main: bool
    #: Hash of the smallest subtree that can belong to a template.
    subtree: int | None = None


def _digest(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "replace")) - (1 << 63)


def _says_left_out(attributes: str) -> bool:
    """Whether a whole name in class, id or role stands for something outside the article."""
    for name in " ".join("".join(found) for found in _MARKED.findall(attributes)).split():
        words = set(re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", name).lower()))
        if words & LEFT_OUT_WORDS and words <= LEFT_OUT_WORDS | PART_WORDS:
            return True
    return False


class _Page:
    def __init__(self) -> None:
        self.open: list[_Element] = [_Element("", False, False, False, 0)]
        self.blocks: list[Block] = []
        self._text: list[str] = []
        #: Open inline elements from one on that is left out, and how many block elements are open around it.
        self._muted: list[str] = []
        self._muted_in = 0

    def text(self, raw: str) -> None:
        if self.open[-1].tag == "head" and raw.strip():
            self.close(len(self.open) - 1)
        if not self.open[-1].left_out and not self._muted:
            self._text.append(raw)

    def end_block(self) -> None:
        text = " ".join(unescape("".join(self._text)).split())
        self._text.clear()
        if text:
            around = self.open[-1]
            self.blocks.append(Block(text, around.in_main, None if around.is_part else _digest(f"{around.tag} {around.in_main} {text}")))

    def start(self, tag: str, attributes: str) -> None:
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            self.close(len(self.open) - 1)
        if tag not in INLINE:
            self.end_block()
            if self.open[-1].tag == "p":
                self.close(len(self.open) - 1)
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag in CLOSES.get(tag, ()):
                self.close(at)
            elif self.open[at].tag in ("ul", "ol", "dl", "table") or tag not in CLOSES:
                break
        if tag in VOID:
            if tag == "br":
                self.text(" ")
            return
        if tag in INLINE:
            if self._muted or _says_left_out(attributes):
                self._muted_in = self._muted_in if self._muted else len(self.open)
                self._muted.append(tag)
            return
        above = self.open[-1]
        left_out = above.left_out or tag in LEFT_OUT or (tag not in WHOLE and _says_left_out(attributes))
        left_out = left_out or (tag == "header" and not above.in_main)
        is_part = above.is_part or (above.in_main and tag in PARTS)
        self.open.append(_Element(tag, left_out, above.in_main or tag in MAIN, is_part, len(self.blocks)))

    def end(self, tag: str) -> None:
        if tag in INLINE:
            if tag in self._muted:
                del self._muted[len(self._muted) - 1 - self._muted[::-1].index(tag) :]
            return
        self.end_block()
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag == tag:
                self.close(at)
                return

    def close(self, at: int) -> None:
        """Ends the open elements from ``at`` on, the innermost first."""
        self.end_block()
        if at < self._muted_in:
            self._muted.clear()
        while len(self.open) > at:
            element = self.open.pop()
            inside = self.blocks[element.first_block :]
            if not element.is_part and any(b.subtree is None for b in inside):
                digest = _digest("\n".join(b.text for b in inside))
                for block in inside:
                    block.subtree = digest if block.subtree is None else block.subtree


def page_blocks(html: str) -> list[Block]:
    """Text blocks of a page in order."""
    page, at = _Page(), 0
    # behind the last ">" there is no whole tag, and none is searched for
    last = html.rfind(">") + 1
    while tag := _TAG.search(html, at, last):
        page.text(html[at : tag.start()])
        at = tag.end()
        if tag[0] == "<!--":
            close = html.find("-->", at)
            at = close + 3 if close >= 0 else len(html)
        if not tag[2]:
            continue
        name = tag[2].lower()
        if tag[1]:
            page.end(name)
        elif name in RAW:
            close = re.compile(rf"</{name}\s*>", re.IGNORECASE).search(html, at)
            at = close.end() if close else len(html)
        else:
            page.start(name, tag[3])
    page.text(html[at:])
    page.close(0)
    return page.blocks


def page_digest(blocks: list[Block]) -> int:
    """Equal for pages with the same article, whatever stands around it."""
    return _digest("\n".join([b.text for b in blocks if b.in_main] or [b.text for b in blocks]))


def main_texts(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    min_pages: int = 5,
) -> DataFrame:
    """``(id, url, text, n_chars)`` for every row of ``pages``.

    White space inside a block becomes one space, and blocks are joined by
    newlines. Where text of ``article`` or ``main`` is left, it is the page's
    text. A subtree belongs to the template if at least ``min_pages`` pages of
    its host have it, however large the host is; inside an article over half of
    the host's pages must have it too. Pages with equal text count once, so
    copies of a page do not make its text a template. Null and empty pages give
    an empty text; pages without a host form a host of their own; repeated rows
    come back repeated; other columns are left out.
    """
    scratch = Scratch(pages.sparkSession, "html-text")
    host = F.lower(F.coalesce(F.regexp_extract(url_col, r"^[\w+.-]+://([^/?#]*)", 1), F.lit("")))
    source = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), host.alias("host"), F.xxhash64(html_col).alias("page"), F.col(html_col).alias("html")
    )
    kind = source.schema["id"].dataType.simpleString()

    # Pages are parsed twice, for the hashes and for the text, so that no text is stored in between.
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            found = [page_blocks(html or "") for html in batch.column("html").to_pylist()]
            distinct = [{(b.subtree, b.in_main) for b in blocks if b.subtree is not None} for blocks in found]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("host"),
                    batch.column("page"),
                    pa.array(list(map(page_digest, found)), pa.int64()),
                    pa.array([[{"subtree": s, "inside": i} for s, i in d] for d in distinct], subtree_type),
                ],
                ["host", "page", "digest", "subtrees"],
            )

    subtree_type = pa.list_(pa.struct([("subtree", pa.int64()), ("inside", pa.bool_())]))
    parsed = scratch.keep(
        source.select("host", "page", "html").mapInArrow(
            hashes, "host string, page long, digest long, subtrees array<struct<subtree:bigint,inside:boolean>>"
        )
    )
    subtrees = parsed.select("host", "page", "digest", F.inline("subtrees"))
    sizes = parsed.select("host", "digest").distinct().groupBy("host").agg(F.count("*").alias("pages"))
    recurring = (
        subtrees.select("host", "subtree", "inside", "digest")
        .distinct()
        .groupBy("host", "subtree", "inside")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= min_pages)
        .join(sizes, "host")
        .where(~F.col("inside") | (2 * F.col("n") > F.col("pages")))
    )
    template = (
        subtrees.join(recurring, ["host", "subtree", "inside"], "left_semi")
        .groupBy("host", "page")
        .agg(F.collect_set("subtree").alias("template"))
    )

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=3)
        for batch in small(batches):
            found = [page_blocks(html or "") for html in batch.column("html").to_pylist()]
            # blocks hold no newlines
            packed = [press.compress("\n".join(b.text for b in blocks).encode("utf-8", "replace")) for blocks in found]
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns[:4],
                    pa.array(packed, pa.binary()),
                    pa.array([[b.in_main for b in blocks] for blocks in found], pa.list_(pa.bool_())),
                    pa.array([[b.subtree for b in blocks] for blocks in found], pa.list_(pa.int64())),
                ],
                ["id", "url", "host", "page", "packed", "in_main", "subtrees"],
            )

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdDecompressor()
        for batch in batches:
            texts = []
            for packed, in_main, subtrees, template in zip(*(batch.column(at).to_pylist() for at in range(2, 6))):
                blocks = list(zip(press.decompress(packed).decode().split("\n"), in_main, subtrees))
                own = [(text, inside) for text, inside, subtree in blocks if subtree is None or subtree not in (template or ())]
                texts.append("\n".join([text for text, inside in own if inside] or [text for text, _ in own]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], ["id", "url", "text"])

    return (
        source.mapInArrow(
            parse, f"id {kind}, url string, host string, page long, packed binary, in_main array<boolean>, subtrees array<long>"
        )
        .join(template, ["host", "page"], "left")
        .select("id", "url", "packed", "in_main", "subtrees", "template")
        .mapInArrow(assemble, f"id {kind}, url string, text string")
        .select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text", F.length("text").cast("long").alias("n_chars"))
    )
