"""Main text of web pages, by the template that pages of one host share.

The tokens of a page are its containers, told apart by their path. Containers that occur on the same
pages of a host have the same occurrence vector and form an equivalence class. Classes found on at least half
of the host's pages are valid; a container occurs wherever one inside it does, so valid classes nest into the
host's template. A template container with the same text on all its pages is part of the
template, as is one that mostly holds links: both are filled in by the site. The others are slots that each page fills with
text of its own, and what stands in them is kept whole, with sentences that recur on every page.

Some slots are not part of the article: their names mark them as menus, headers, footers, sidebars,
notices, adverts, forms or comments. A name or a form says nothing about a container that wraps the article.

Occurrence vectors are compared by a hash over pages that is summed like any aggregate,
so a host with very many pages needs no more memory than one with few.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from paddock.llm.scratch import Scratch, join_small
from paddock.llm.words import slices

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|</?[a-z!?][^>]*>", re.IGNORECASE | re.DOTALL)
NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)

# Elements that do not end a block of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
CONTAINERS = frozenset("html head body div section article main nav header footer aside form dialog menu ul ol dl table figure "
                       "blockquote details fieldset button select center td".split())
ARTICLES = frozenset(["article", "main"])
OUTSIDE = frozenset("head nav footer aside dialog menu button select".split())
# Words in a class, id or role that name a part which is not the article.
MARKS = frozenset("ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar menu nav navbar "
                  "navigation breadcrumb breadcrumbs footer header masthead topbar cookie cookies consent notice gdpr popup modal comment "
                  "comments disqus respond share sharing social related recommended newsletter subscribe signup login search "
                  "pagination pager toolbar widget complementary contentinfo".split())

SUPPORT = 0.5  # share of a host's pages on which the containers of its template occur
MAX_LINKS = 0.6


@dataclass(slots=True)
class Box:
    """A container: its parent's place in the page, its tag, whether a name or a form marks it, and the hash of its path."""

    parent: int
    name: str
    marked: bool
    path: int


@dataclass(slots=True)
class Block:
    """Text between two block boundaries, the place of its container, and how much of it is in links."""

    box: int
    text: str
    linked: int


def _hash(text: str) -> int:
    return xxh3_64_intdigest(text.encode("utf-8", "surrogatepass")) - (1 << 63)


def _parts(boxes: list[Box], blocks: list[Block]) -> list[tuple[bool, bool]]:
    """Whether each container is outside the article, and whether it is in an article or main element.

    A mark does not count if the container wraps most of the text in articles, or else in the main
    element, or else on the page; links are no text here. Inside an article it counts unless no text would be left.
    """
    level = [0]  # 2 in an article, 1 in the main element, -1 in an element that is never part of either
    for x in boxes[1:]:
        up, name, marked = level[x.parent], x.name, x.marked
        if up < 0 or name in OUTSIDE or (name == "header" and not up):
            level.append(-1)
        else:
            level.append(2 if name == "article" and not marked else max(up, 1) if name == "main" else up)
    core = max((level[x.box] for x in blocks if len(x.text) > x.linked), default=0)
    held = [0] * len(boxes)
    for x in blocks:
        held[x.box] += len(x.text) - x.linked if level[x.box] == core else 0
    for i in range(len(boxes) - 1, 0, -1):
        held[boxes[i].parent] += held[i]
    parts = [(False, False)]
    for i, x in enumerate(boxes[1:], 1):
        (outside, article), name, marked = parts[x.parent], x.name, x.marked
        if name in ARTICLES:
            outside = outside and (name != "main" or level[i] < 0)
            article = article or not outside
        elif name not in ("html", "body"):
            wraps = 2 * held[i] > held[0] if level[i] < 2 else held[i] == held[0]
            outside = outside or name in OUTSIDE or (name == "header" and not article) or (marked and not wraps)
        parts.append((outside, article))
    return parts


def page_blocks(html: str) -> tuple[list[Block], list[Box]]:
    """The blocks of a page and its containers, both in order. The first container stands for the page."""
    boxes, stack, still_open = [Box(0, "", False, 0)], [0], Counter()
    found, pieces, linked, in_link, at, skip = [], [], 0, 0, 0, False

    def end_block() -> None:
        nonlocal pieces, linked
        text = " ".join("".join(pieces).split())
        if text:
            found.append(Block(stack[-1], text, min(linked, len(text))))
        pieces, linked = [], 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            text = unescape(text)
            pieces.append(text)
            linked += len(text) if in_link else 0

    for tag in TAG.finditer(html, 0, html.rfind(">") + 1):  # no sign behind the last ">" can begin a tag
        add(html[at:tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            skip = bool(tag[1] and not tag[0].lower().rstrip("> \t\r\n").endswith("</" + tag[1].lower())
                        or tag[0].startswith("<!--") and not tag[0].endswith("-->"))
            continue
        if name in INLINE:
            in_link = int(not tag[2]) if name == "a" else in_link
            continue
        end_block()
        if name not in CONTAINERS:
            continue
        if tag[2]:
            if still_open[name]:
                while (last := boxes[stack.pop()].name) != name:
                    still_open[last] -= 1
                still_open[name] -= 1
            in_link = 0
        elif not tag[4].endswith("/"):
            names = " ".join(a or b or c for a, b, c in NAMES.findall(tag[4])).lower()
            marked = name == "form" or not MARKS.isdisjoint(re.split(r"[^a-z]+", names))
            boxes.append(Box(stack[-1], name, marked, _hash(f"{boxes[stack[-1]].path} {name} {names}")))
            stack.append(len(boxes) - 1)
            still_open[name] += 1
    if not skip:  # else a comment or script runs to the end of the page
        add(html[at:])
    end_block()
    return found, boxes


def main_text(html: str, template: set[int]) -> str:
    """A page's text in the slots of its host's template; ``template`` has the paths of the containers that the site fills."""
    blocks, boxes = page_blocks(html)
    filled = [False]
    for x in boxes[1:]:
        filled.append(filled[x.parent] or x.path in template)
    parts = _parts(boxes, blocks)
    own = [x for x in blocks if not parts[x.box][0]]
    own = [x for x in own if not filled[x.box]] or own  # a page of template text only is a copy that makes up its host
    return " ".join(x.text for x in [x for x in own if parts[x.box][1]] or own)


def host_of(url: str | None) -> str:
    found = re.match(r"\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#\s]*)", url or "", re.IGNORECASE)
    return found[1].lower() if found else ""


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per page and container path: hashes of the page with the number of occurrences and of all text inside,
    and the characters in it and in its links. The path 0 stands for the page."""
    for part in (x for b in batches for x in slices(b, "html")):
        rows = []
        for page, url, html in zip(*(part.column(c).to_pylist() for c in ("page_id", "url", "html"))):
            blocks, boxes = page_blocks(html or "")
            inside = [[0, 0, 0] for _ in boxes]
            for x in blocks:
                sums = inside[x.box]
                sums[0] += _hash(x.text)
                sums[1] += len(x.text)
                sums[2] += x.linked
            tally: dict[int, list[int]] = {}
            for x, sums in zip(reversed(boxes), reversed(inside)):
                above, own = inside[x.parent], tally.setdefault(x.path, [0, 0, 0, 0])
                own[0] += 1
                for i, value in enumerate(sums):
                    own[i + 1] += value
                    if x.path:
                        above[i] += value
            host, own = host_of(url), _hash(html or "")
            rows += [(host, path, _hash(f"{page} {own} {n}"), text % (1 << 63), chars, links) for path, (n, text, chars, links) in tally.items()]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["host", "path", "page", "text", "chars", "links"])


def host_templates(pages: DataFrame) -> DataFrame:
    """``host`` and ``template``, the paths of the template containers that hold the site's own text or links."""
    tokens = pages.select("page_id", "url", "html").mapInArrow(_tokens, "host string, path long, page long, text long, chars long, links long")
    scratch = Scratch(pages.sparkSession, "templates")
    containers = scratch.keep("containers", tokens.groupBy("host", "path").agg(
        F.count("*").alias("pages"), F.bit_xor("page").alias("vector"), (F.min("text") == F.max("text")).alias("same"),
        F.sum("chars").alias("chars"), F.sum("links").alias("links")).where("pages > 1"))
    hosts = scratch.keep("hosts", containers.where("path = 0").select("host", F.col("pages").alias("all_pages")))
    classes = (join_small(containers.where("path != 0"), hosts, "host", "inner").where(F.col("pages") >= SUPPORT * F.col("all_pages"))
               .groupBy("host", "vector").agg(F.collect_list(F.when(
                   (F.col("chars") > 0) & (F.col("same") | (F.col("links") > MAX_LINKS * F.col("chars"))), F.col("path"))).alias("filled")))
    return classes.groupBy("host").agg(F.flatten(F.collect_list("filled")).alias("template"))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of each row of ``pages``.

    Null html is an empty page with an empty text; pages without a host in their ``url`` share one
    template. Repeated rows are extracted alike. Other columns of ``pages`` are not read.
    """
    kind = pages.schema["page_id"].dataType.simpleString()
    templates = Scratch(pages.sparkSession, "templates").keep("hosts", host_templates(pages).where("size(template) > 0"))
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"(?i)^\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#\s]*)", 1))
    joined = join_small(pages.select("page_id", "url", "html", host.alias("host")), templates, "host")

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (x for b in batches for x in slices(b, "html")):
            texts = [main_text(html or "", set(template or ())) for html, template in zip(*(part.column(c).to_pylist() for c in ("html", "template")))]
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return joined.select("page_id", "url", "html", "template").mapInArrow(extracted, f"page_id {kind}, url string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    return extract_text(spark.read.parquet(f"{tables_dir}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
