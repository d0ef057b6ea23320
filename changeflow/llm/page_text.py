"""Extract the main text of web pages with a wrapper induced for each host.

Pages of one host are filled into the same template. Each page's tree of blocks
(siblings of one kind share a node) is aligned with the host's most common tree
by simple tree matching. Within matching nodes siblings are aligned by their text: a
block that stands there on all pages is part of the template. Blocks that vary
fill the node's slots, and slots hold the content. What is marked up as a menu, advert, footer
and the like varies too, but is never content. An article's own headings always are, even
if it shares them with others.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.common import materialize
from .scratch import scratch
from .url_rules import url_parts

#: A text must be the same on so many different pages of a host to belong to the template.
PAGES = 3
#: Wrappers of up to so many bytes in all are sent to every executor; more are joined by shuffling.
BYTES_TO_BROADCAST = 32 << 20

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|template|noscript|textarea|svg)\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?][^>]*>""", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements that run within a line of text.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements, and names in class, id or role, that mark what is not part of the article.
ASIDE = set("head title nav aside footer header form button select menu dialog iframe object".split())
ASIDE_NAMES = set("ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary contentinfo consent cookie cookies "
                  "disqus footer header login menu modal nav navbar navigation newsletter notice notices popup promo promotion related search share sharing "
                  "sidebar social sponsor sponsored subscribe toolbar widget".split())
#: Words that may stand beside those in a name, as in comment-list. Any other word gives the name another meaning, as in has-sidebar.
NEUTRAL = set("area bar bottom box container global inner item items left list main outer page primary right secondary section site top wrap wrapper".split())
MAIN = {"article", "main"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: An element that starts while one of these is open closes it.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_KEEPS = {"ul", "ol", "dl", "table", "article", "section", "div", "body", "blockquote", "main"}


@dataclass
class Slot:
    """A node of a page's tree that stands for all siblings of its kind."""

    label: str
    aside: bool
    main: bool
    named: bool = False
    children: dict[str, Slot] = field(default_factory=dict)
    blocks: list[tuple[int, str]] = field(default_factory=list)

    def shape(self) -> str:
        """The labels below this node, each child in <>."""
        parts: list[str] = []
        left: list[Slot | str] = [self]
        while left:
            item = left.pop()
            if isinstance(item, str):
                parts.append(item)
            else:
                parts.append(item.label)
                for child in reversed(item.children.values()):
                    left += [">", child, "<"]
        return "".join(parts)

    def walk(self) -> Iterator[Slot]:
        """This node and all below it, parents first, in the order of the page."""
        left = [self]
        while left:
            slot = left.pop()
            yield slot
            left.extend(reversed(slot.children.values()))


def _aside_names(attributes: str) -> set[str]:
    """The words of ASIDE_NAMES in class names, ids and roles that say nothing else."""
    found: set[str] = set()
    for values in _NAMES.findall(attributes):
        for name in "".join(values).lower().split():
            words = {w for w in re.split(r"[^a-z0-9]+", name) if w.isalpha()} - (NEUTRAL - ASIDE_NAMES)
            if words <= ASIDE_NAMES:
                found |= words
    return found


def _settle_asides(root: Slot) -> None:
    """Make what is named as an aside one, with all below it, unless it is a wrapper around the page's article.

    Within an article the name always holds: comments and teasers are often marked up as articles too.
    """
    found: list[tuple[Slot, Slot | None, bool]] = [(root, None, False)]
    for slot, _, within in found:
        within = within or slot.label.split(".")[0] == "article"
        found.extend((child, slot, within) for child in slot.children.values())
    wraps: set[int] = set()
    for slot, parent, _ in reversed(found):
        if parent and not slot.aside and (id(slot) in wraps or slot.label in MAIN):
            wraps.add(id(parent))
    for slot, parent, within in found:
        slot.aside |= bool(parent and parent.aside) or (slot.named and (within or id(slot) not in wraps))


def parse(html: str | None) -> Slot:
    """The page's tree with the text of every block: decoded, white space turned into single spaces, and trimmed."""
    root = Slot("page", False, False)
    open_: list[tuple[str, Slot]] = [("page", root)]
    text: list[str] = []
    html, at, n = html or "", 0, 0

    def flush() -> None:
        nonlocal n
        if text:
            block = " ".join(unescape("".join(text)).split())
            if block:
                open_[-1][1].blocks.append((n, block))
                n += 1
            text.clear()

    for token in _TOKEN.finditer(html):
        if token.start() > at:
            text.append(html[at:token.start()])
        at = token.end()
        tag = token[3]
        if not tag:
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "br":
                text.append(" ")
            continue
        flush()
        if token[2]:
            for k in range(len(open_) - 1, 0, -1):
                if open_[k][0] == tag:
                    del open_[k:]
                    break
            continue
        closes = _CLOSES.get(tag, set()) | {"p"}
        for k in range(len(open_) - 1, 0, -1):
            if open_[k][0] in closes:
                del open_[k:]
                break
            if open_[k][0] in _KEEPS:
                break
        names = _aside_names(token[4] or "") if tag not in ("html", "body", "main") else set()
        parent = open_[-1][1]
        # An article's own header holds its title.
        aside = parent.aside or (tag in ASIDE and not (tag == "header" and parent.main))
        label = ".".join([tag, *sorted(names)])
        slot = parent.children.setdefault(label, Slot(label, aside, parent.main or tag in MAIN, bool(names)))
        if tag not in VOID:
            open_.append((tag, slot))
    text.append(html[at:])
    flush()
    _settle_asides(root)
    return root


def _nodes(shape: str) -> list[tuple[str, list[int]]]:
    """Each node of a shape, from the root downwards, with its label and the numbers of its children."""
    nodes: list[tuple[str, list[int]]] = []
    path: list[int] = []
    for mark, label in re.findall(r"([<>])([^<>]*)", f"<{shape}>"):
        if mark == ">":
            path.pop()
            continue
        if path:
            nodes[path[-1]][1].append(len(nodes))
        path.append(len(nodes))
        nodes.append((label, []))
    return nodes


@lru_cache(maxsize=10_000)
def align(shape: str, other: str) -> dict[int, int]:
    """Simple tree matching: which node of one tree matches which of the other, both numbered from the root downwards.

    Matching nodes have the same label, matching parents and the same order, and
    there are as many of them as possible.
    """
    a, b = _nodes(shape), _nodes(other)
    pairs = [(0, 0)] if a[0][0] == b[0][0] else []
    for i, j in pairs:
        # Siblings have different labels, so a node has one possible partner.
        partners = {b[y][0]: y for y in b[j][1]}
        pairs.extend((x, partners[a[x][0]]) for x in a[i][1] if a[x][0] in partners)
    # For each pair the number of matches from it downwards, and its matching children as a linked list.
    best: dict[tuple[int, int], tuple[int, tuple | None]] = {}
    for i, j in reversed(pairs):
        row: list[tuple[int, tuple | None]] = [(0, None)] * (len(b[j][1]) + 1)
        for x in a[i][1]:
            new = [row[0]]
            for k, y in enumerate(b[j][1]):
                both = (row[k][0] + best[x, y][0], (row[k][1], (x, y))) if (x, y) in best else row[k]
                new.append(max(row[k + 1], new[k], both, key=lambda found: found[0]))
            row = new
        best[i, j] = row[-1][0] + 1, row[-1][1]
    matched = pairs[:1]
    for pair in matched:
        children = best[pair][1]
        while children:
            children, child = children
            matched.append(child)
    return dict(matched)


def _place(slot: int, block: str) -> int:
    """A block of text at a node of the wrapper, as one number."""
    return slot << 32 | zlib.crc32(block.encode())


def main_text(html: str | None, wrapper: str | None, template: list[int] | None) -> str:
    """The page's content: varying blocks of the article (of the whole page, if no article is marked), a line each."""
    root = parse(html)
    slots = list(root.walk())
    marked = any(slot.main and not slot.aside for slot in slots)
    same = align(root.shape(), wrapper) if wrapper and template else {}
    fixed = set(template or [])
    blocks = []
    for k, slot in enumerate(slots):
        if not slot.aside and (slot.main or not marked):
            own = k not in same or slot.main and slot.label in HEADINGS
            blocks += [(n, block) for n, block in slot.blocks if own or _place(same[k], block) not in fixed]
    return "\n".join(block for _, block in sorted(blocks))


def _shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's shape, and for each node in it the different blocks of text, as checksums."""
    for batch in batches:
        out = []
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
            root = parse(html)
            texts = [[] if slot.aside else sorted({_place(0, text) for _, text in slot.blocks}) for slot in root.walk()]
            out.append((host, root.shape(), zlib.crc32((html or "").encode()), texts))
        yield pa.RecordBatch.from_arrays([pa.array([row[k] for row in out], kind) for k, kind in enumerate([pa.string(), pa.string(), pa.int64(), pa.list_(pa.list_(pa.int64()))])],
                                         names=["host", "shape", "page", "texts"])


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The wrapper's nodes that a page fills, and with which texts; a row with text null stands for the page itself."""
    for batch in batches:
        out = [(row["host"], same[k], text) for row in batch.to_pylist() for same in [align(row["shape"], row["wrapper"])]
               for k, texts in enumerate(row["texts"]) if texts and k in same for text in [None, *texts]]
        yield pa.RecordBatch.from_arrays([pa.array([row[k] for row in out], kind) for k, kind in enumerate([pa.string(), pa.int64(), pa.int64()])],
                                         names=["host", "slot", "text"])


def wrappers(pages: DataFrame) -> DataFrame:
    """One row (host, wrapper, template) for each host: its most common tree, and the blocks of it that all pages share.

    All pages count, but equal ones only once. `pages` has columns host and html.
    """
    spark = pages.sparkSession
    with scratch(spark, "wrappers") as keep:
        shapes = keep(pages.select("host", "html").mapInArrow(_shapes, "host string, shape string, page long, texts array<array<long>>"), "shapes")
        common = keep(shapes.groupBy("host", "shape").agg(F.count("*").alias("n")).groupBy("host").agg(F.max_by("shape", F.struct("n", "shape")).alias("wrapper")), "common")
        texts = shapes.dropDuplicates(["host", "page"]).join(common, "host").mapInArrow(_aligned, "host string, slot long, text long")
        counts = keep(texts.groupBy("host", "slot", "text").agg(F.count("*").alias("pages")), "counts")
        filled = counts.where(f"text is null and pages >= {PAGES}").drop("text")
        fixed = (counts.where("text is not null").join(filled, ["host", "slot", "pages"]).groupBy("host")
                 .agg(F.collect_list(F.shiftleft("slot", 32).bitwiseOR(F.col("text"))).alias("template")))
        return materialize(common.join(fixed, "host", "left"), "wrappers")


def with_main_text(pages: DataFrame) -> DataFrame:
    """One row (page_id, url, text) for each row of pages, repeated ones too.

    Null html counts as empty and has an empty text; pages whose url is null or
    has no host share one wrapper. Other columns are ignored.
    """
    pages = pages.select("page_id", "url", "html", url_parts("url")[0].alias("host"))
    known = wrappers(pages)
    size = known.agg(F.sum(F.octet_length("wrapper") + 8 * F.coalesce(F.size("template"), F.lit(0)) + 100)).first()[0] or 0
    if size <= BYTES_TO_BROADCAST:
        known = F.broadcast(known)

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(*row) for row in zip(*(batch.column(c).to_pylist() for c in ("html", "wrapper", "template")))]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    return pages.join(known, "host", "left").select("page_id", "url", "html", "wrapper", "template").mapInArrow(extracted, "page_id long, url string, text string")
