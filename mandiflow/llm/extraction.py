"""Main text of web pages, found by consensus of the pages of a host.

Pages of one site share a template.  Each page names the container that holds
most of its readable text, as a path of tags and classes without numbers.  The
path that most pages of a host name wins, and all of them are read through it.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mandiflow.session import materialize

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|iframe|svg|math|textarea|select|object|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)>|<[!?/][^>]*>|</?[a-z][^<>]*\Z", re.S | re.I)
_ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_VOID = set("area base col embed hr img input link meta param source track wbr".split())
_BOXES = set("article body div main section table tbody td th tr".split())
_BLOCKS = _BOXES | set("address blockquote caption center dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 html li ol p "
                       "pre summary ul hr".split())
_BOILERPLATE = set("aside button dialog footer head header menu nav".split())
# What may lack an end tag ends where one of these starts, within the element named last.
_CELLS, _ROWS, _PARTS = {"td", "th"}, {"tr"}, {"tbody", "thead", "tfoot", "caption", "colgroup"}
_ENDED_BY = {"td": (_CELLS, "table"), "th": (_CELLS, "table"), "tr": (_CELLS | _ROWS, "table"),
             **{part: (_CELLS | _ROWS | _PARTS, "table") for part in _PARTS}}
_HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
# Whole names only: longer ones such as "with-sidebar" or "related-work" often belong to the text.
_NOTES = set(
    "ad ads adsbygoogle advert advertisement advertisements advertising adverts ad-banner ad-container ad-slot ad-unit ad-wrapper banner "
    "breadcrumb breadcrumbs comment comments commentlist comment-list comments-area comment-section comments-section consent cookie "
    "cookies cookie-banner cookie-bar cookie-consent cookie-notice disqus disqus_thread footer site-footer page-footer header site-header "
    "masthead menu main-menu nav-menu modal nav navbar main-nav navigation main-navigation post-navigation site-navigation newsletter "
    "newsletter-signup pagination popup promo promos promotion promotions related related-articles related-posts related-stories share "
    "share-buttons sharing sidebar social social-links social-share sponsor sponsored sponsors subscribe toolbar widget widget-area".split())
_DIGITS = re.compile(r"\d+")


class Path:
    """A container on a page: all boxes with the same tags and classes down from the top."""

    def __init__(self, name: str = "", outer: Path | None = None):
        self.name, self.outer = name, outer
        self.inner: dict[str, Path] = {}

    def down(self, name: str) -> Path:
        if name not in self.inner:
            self.inner[name] = Path(name, self)
        return self.inner[name]

    def __str__(self) -> str:
        names, at = [], self
        while at.outer:
            names.append(at.name)
            at = at.outer
        return "".join("/" + name for name in reversed(names))


@dataclass
class Block:
    path: Path
    text: str
    plain: int  # characters outside links


def text_blocks(page: str | None) -> list[Block]:
    """The blocks of readable text in page order, without those in boilerplate elements.

    Forms and boxes named like boilerplate are left out too, unless one holds most
    of the page's text outside links.  White space in a block becomes one space.  Tags
    left open end with what encloses them; unfinished markup at the end is no
    text.
    """
    blocks, sizes, outer = _read_blocks(page or "", frozenset())
    for place in reversed(outer):  # a box holds what the boxes within it hold; those come later
        sizes[outer[place]] += sizes[place]
    most = frozenset(place for place in outer if 2 * sizes[place] > sizes[0])
    return _read_blocks(page or "", most)[0] if most else blocks


def _read_blocks(page: str, shown: frozenset[int]) -> tuple[list[Block], Counter[int], dict[int, int]]:
    """Blocks; characters outside links by the innermost box that may be boilerplate; and the box around each of those.

    A box is named by its place in the page, 0 is the page.  Boxes in ``shown`` are read.
    """
    blocks: list[Block] = []
    open_tags = [("", Path(), False, 0)]  # tag, container, whether hidden, innermost doubtful box (-1: certain boilerplate)
    sizes: Counter[int] = Counter()
    outer: dict[int, int] = {}
    words: list[str] = []
    link, plain = False, 0

    def end_block() -> None:
        nonlocal plain
        if text := " ".join(html.unescape("".join(words)).split()):
            blocks.append(Block(open_tags[-1][1], text, plain))
        words.clear()
        plain = 0

    def read(text: str) -> None:
        nonlocal plain
        if text:
            _, _, hidden, box = open_tags[-1]
            size = 0 if link else len(text.strip())
            if box >= 0:
                sizes[box] += size
            if not hidden:
                words.append(text)
                plain += size

    at = 0
    for m in _MARKUP.finditer(page):
        read(page[at:m.start()])
        at = m.end()
        closing, tag = m[2], (m[3] or "").lower()
        if tag == "a":
            link = not closing
        elif tag == "br":
            words.append(" ")
        block = tag in _BLOCKS or tag in _BOILERPLATE or tag == "form"
        if tag in _VOID and tag != "hr" or not (block or _ATTRIBUTE.search(m[4] or "") or closing):
            continue
        if closing:
            depth = next((d for d in range(len(open_tags) - 1, 0, -1) if open_tags[d][0] == tag), 0)
            if depth:
                if block:
                    end_block()
                del open_tags[depth:]
            continue
        marks = {k.lower(): a or b or c for k, a, b, c in _ATTRIBUTE.findall(m[4])}
        if block:
            end_block()
            # A paragraph or list item ends where the next block of its box starts.
            while open_tags[-1][0] in ("p", tag if tag in ("li", "dt", "dd") else "p"):
                open_tags.pop()
        if tag in _ENDED_BY:
            ended, within = _ENDED_BY[tag]
            for depth in range(len(open_tags) - 1, 0, -1):
                if open_tags[depth][0] == within:
                    break
                if open_tags[depth][0] in ended:
                    del open_tags[depth:]
        if tag == "hr":
            continue
        _, path, hidden, box = open_tags[-1]
        if tag in _BOXES:
            path = path.down(".".join([tag, *_DIGITS.sub("", marks.get("class", "")).replace("/", "-").lower().split()]))
        if tag in _BOILERPLATE:
            hidden, box = True, -1
        elif box >= 0 and (tag == "form" or tag != "body" and tag not in _HEADINGS
                           and not _NOTES.isdisjoint(" ".join(marks.values()).lower().split())):
            outer[at] = box
            hidden, box = hidden or at not in shown, at
        open_tags.append((tag, path, hidden, box))
    read(page[at:])
    end_block()
    return blocks, sizes, outer


def _main(blocks: list[Block]) -> Path:
    held: Counter[Path] = Counter()
    length: Counter[Path] = Counter()
    for block in blocks:
        held[block.path] += block.plain
        length[block.path] += len(block.text)
    root = blocks[0].path if blocks else Path()
    while root.outer:
        root = root.outer
    order = [root]
    for path in order:
        order.extend(path.inner.values())
    for path in reversed(order[1:]):
        held[path.outer] += held[path]
        length[path.outer] += length[path]
    if not held[root]:
        return root
    most = [path for path in order[1:] if held[path] >= 0.8 * held[root]]  # one within the other
    if articles := [path for path in most if re.match(r"(article|main)\b", path.name)]:
        return articles[0]
    best = most.pop() if most else root
    for outer in reversed(most):
        added = length[outer] - length[best]
        if 2 * (held[outer] - held[best]) < added:
            break
        if added:
            best = outer
    return best


def main_path(blocks: list[Block]) -> str:
    """Path of the container with the main text: an article if one holds most of it, else the innermost that does.

    That container often lacks the title and the lead beside it, so those around
    it are taken as long as they add text that is not mostly links.
    """
    return str(_main(blocks))


def main_text(page: str | None, path: str | None) -> str:
    """Blocks below ``path``, a line each; where the page has none, below its own main path."""
    blocks = text_blocks(page)
    if not blocks:
        return ""
    root = blocks[0].path
    while root.outer:
        root = root.outer
    chosen: Path | None = root
    for name in (path or "").split("/")[1:]:
        chosen = chosen and chosen.inner.get(name)

    def inside(top: Path) -> list[str]:
        below = {id(top)}
        stack = [top]
        while stack:
            inner = stack.pop().inner.values()
            below.update(map(id, inner))
            stack.extend(inner)
        return [b.text for b in blocks if id(b.path) in below]

    return "\n".join(path and chosen and inside(chosen) or inside(_main(blocks)))


def extract_main_text(pages: DataFrame, url: str = "url", page: str = "html", text: str = "text") -> DataFrame:
    """Add the main text of each page; empty for null pages and those without text.

    Votes are added up per host and path before any row moves, so a host with
    many pages is no burden.  An existing column named like ``text`` is replaced;
    all other columns stay.
    """
    @F.arrow_udf("string")
    def voted(values: pa.Array) -> pa.Array:
        return pa.array([main_path(text_blocks(v.as_py())) for v in values], pa.string())

    @F.arrow_udf("string")
    def extracted(values: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array([main_text(v.as_py(), p.as_py()) for v, p in zip(values, paths)], pa.string())

    host = F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)).alias("host")
    votes = pages.select(host, voted(page).alias("path")).where("path <> ''").groupBy("host", "path").count()
    winners = votes.groupBy("host").agg(F.max_by("path", F.struct("count", "path")).alias("path"))
    # Written first: Spark then knows its size and decides by it whether pages have to move for the join.
    winners = materialize(pages.sparkSession, winners, "paths")
    joined = pages.select(F.struct("*").alias("row"), host).join(winners, "host", "left")
    return joined.select(*(F.col("row")[c].alias(c) for c in pages.columns if c != text),
                         extracted(F.col("row")[page], "path").alias(text))
