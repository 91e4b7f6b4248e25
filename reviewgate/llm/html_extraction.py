"""Main text of web pages by a site style tree.

The pages of one host share their templates. Their element trees are merged
into one style tree, whose nodes are the paths of tag and class names from the
body down. For each node with text, two entropies tell how much it matters:
how much its layout differs between pages (the tags of its text blocks), and how
little of its content recurs on other pages. A node that looks and reads the same on nearly
every page is part of the template, and is cut from each page. Pages of a host with the same
text count once, so copies of an article don't make it a template. Text in a marked article is never
cut, nor is a heading of text that stays.

Elements that say what they are need no statistics: menus, footers, side
bars, forms, scripts, adverts, notices and reader comments go by tag, role or
class name, and if a page marks its article, only text inside it stays. A class name
says nothing about an element that holds the article.

What is left is joined in page order, one line for each block. Character
references are decoded and white space within a block becomes one space.
Unclosed and truncated markup is read as browsers do. Null and empty pages have an empty
text. Pages without a host in their address, and hosts with few pages, are
judged without a tree. Rows are kept as they come, repeated ones too; other columns are ignored.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewgate.llm.tables import read

#: A node counts as template if it is on so many pages of its host at least and matters less than this.
MIN_PAGES, MIN_IMPORTANCE = 10, 0.2
#: The part of the layout in a node's importance; the rest is its content.
LAYOUT_PART = 0.1
#: The pages of a host are dealt out in so many lots, as one host may have most pages.
HOST_LOTS = 64

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var br wbr img".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements whose content is not markup: it ends at their end tag only.
RAW = frozenset("script style title textarea noscript template iframe noembed noframes xmp".split())
ASIDE = frozenset("nav footer aside form button select dialog menu svg canvas object audio video head".split())
ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu menubar".split())
#: Class names and ids of these words mark what isn't the article.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent gdpr notice popup modal "
    "sidebar related recommended share sharing social comment comments disqus respond newsletter subscribe signup "
    "login menu nav navbar navigation breadcrumb breadcrumbs pagination footer masthead widget toolbar".split())
#: They may stand beside these in a name; with any other word (``has-sidebar``, ``content-sidebar-wrap``) it tells of something else.
PLACE_WORDS = frozenset(
    "area bar block bottom box buttons form global inner item items left link links list main page post posts primary right "
    "secondary section site top".split())
#: An open element of the left kind ends where one of the right kinds begins.
_ITEMS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
          "option": {"option"}}
_LISTS = frozenset("ul ol dl table select body article section div".split())

_TAG = re.compile(r"""<(?:!--(?:.*?-->|.*)|[!?][^>]*>?|(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)(>?))""", re.S)
_NAMED = re.compile(r"""\b(class|id|role|hidden|style|itemprop)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Block(NamedTuple):
    """A run of text between block-level tags."""

    node: str
    text: str
    aside: bool
    article: bool


class _Open(NamedTuple):
    tag: str
    node: str
    aside: bool
    article: bool
    named: tuple[int, ...] = ()  # the elements around it, and itself, that are asides by name only


def _names_aside(name: str) -> bool:
    words = {w.lower() for w in _WORD.findall(name)}
    return not words.isdisjoint(ASIDE_WORDS) and words <= ASIDE_WORDS | PLACE_WORDS


def _around_articles(marked: set[tuple[int, ...]]) -> set[int]:
    """The elements named as asides that hold an article, given those around each article. An article in more of them
    than another one, such as a reader's comment, doesn't count."""
    return {k for names in marked if not any({*other} < {*names} for other in marked) for k in names}


def _opened(tag: str, attributes: str, parent: _Open, number: int) -> _Open:
    names = {k.lower(): (v or "").strip("\"'") for k, v in _NAMED.findall(attributes)} if attributes.strip() else {}
    aside = (parent.aside or tag in ASIDE or (tag == "header" and not parent.article) or "hidden" in names
             or names.get("role", "").lower() in ASIDE_ROLES or "display:none" in names.get("style", "").replace(" ", "").lower())
    named = tag not in ("html", "body", "article", "main") and any(
        _names_aside(name) for name in f"{names.get('class', '')} {names.get('id', '')}".split())
    article = parent.article or tag in ("article", "main") or names.get("role") == "main" or names.get("itemprop") == "articleBody"
    style = ".".join([tag, *sorted(names.get("class", "").lower().split())])
    return _Open(tag, f"{parent.node}/{style}", aside, article, (*parent.named, number) if named else parent.named)


def page_blocks(html: str | None) -> list[Block]:
    """The blocks of text of a page, in its order."""
    html = html or ""
    found: list[tuple[Block, tuple[int, ...]]] = []
    marked: dict[str, set[tuple[int, ...]]] = {"article": set(), "main": set()}
    stack = [_Open("", "", False, False)]
    parts: list[str] = []
    at = 0

    def flush() -> None:
        if parts:
            if text := " ".join(unescape("".join(parts)).split()):
                found.append((Block(stack[-1].node, text, stack[-1].aside, stack[-1].article), stack[-1].named))
            parts.clear()

    def close(tags: set[str], until: frozenset[str] = frozenset()) -> None:
        for k in range(len(stack) - 1, 0, -1):
            if stack[k].tag in tags:
                del stack[k:]
                return
            if stack[k].tag in until:
                return

    while tag := _TAG.search(html, at):
        parts.append(html[at:tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if not tag[4]:  # the page ends within this tag
            at = len(html)
            break
        if name in INLINE:
            if name == "br":
                parts.append(" ")
            continue
        flush()
        if tag[1]:
            close({name})
        elif name in RAW:
            end = re.compile(f"</{re.escape(name)}[\\s/>]", re.I).search(html, at)
            at = end.start() if end else len(html)
        else:
            close({"p"}, _LISTS)
            if name in _ITEMS:
                close(_ITEMS[name], _LISTS)
            if name not in VOID:
                stack.append(_opened(name, tag[3], stack[-1], at))
                if stack[-1].article and not stack[-1].aside and (name in marked or not stack[-2].article):
                    marked["main" if name == "main" else "article"].add(stack[-1].named)
    parts.append(html[at:])
    flush()
    holders = _around_articles(marked["article"]) | _around_articles(marked["main"])
    return [block._replace(aside=block.aside or not holders.issuperset(named)) for block, named in found]


def main_text(html: str | None, template: frozenset[str] = frozenset()) -> str:
    """The text of a page without asides and without the nodes of the site's template."""
    blocks = [b for b in page_blocks(html) if not b.aside]
    if any(b.article for b in blocks):
        blocks = [b for b in blocks if b.article]
    kept: list[str] = []
    after = ""  # the node of the next block, if that stays
    for block in reversed(blocks):
        parent, _, tag = block.node.rpartition("/")
        heads = tag.split(".")[0] in HEADINGS and after.startswith(f"{parent}/")
        after = ""
        if block.article or heads or block.node not in template:
            kept.append(block.text)
            after = block.node
    return "\n".join(reversed(kept))


def host(url: Column | str) -> Column:
    """The host name in an address, in lower case; null if it has none."""
    name = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+)", 1))
    return F.when(name != "", name)


def style_tree(pages: DataFrame) -> DataFrame:
    """For each host and node with text outside marked articles: the different pages that have it and its importance, 0 to 1.

    ``pages`` has ``host`` and ``html``. Each page sends one row with a digest of its text, by which
    copies are left out, and the digests of the blocks in each node.
    """
    kind = pa.list_(pa.struct([("node", pa.string()), ("texts", pa.list_(pa.int64()))]))

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for site, html in zip(batch.column(0).to_pylist(), batch.column(1)):
                nodes: dict[str, list[int]] = {}
                blocks = [b for b in page_blocks(html.as_py()) if not b.aside]
                for block in blocks:
                    if not block.article:
                        nodes.setdefault(block.node, []).append(zlib.crc32(block.text.encode()))
                if nodes:
                    page = blake2b("\n".join(b.text for b in blocks).encode(), digest_size=16).digest()
                    rows.append((site, page, [{"node": k, "texts": v} for k, v in nodes.items()]))
            columns = [*zip(*rows)] or [()] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.string(), pa.binary(), kind))],
                                             names=["host", "page", "nodes"])

    different = (pages.where(F.col("host").isNotNull()).select("host", "html")
                 .mapInArrow(parts, "host string, page binary, nodes array<struct<node:string,texts:array<bigint>>>")
                 .groupBy("host", "page").agg(F.first("nodes").alias("nodes")))
    nodes = different.select("host", F.inline("nodes"))
    values = F.concat(F.array(F.struct(F.lit(True).alias("layout"), F.size("texts").cast("bigint").alias("value"))),
                      F.transform(F.array_distinct("texts"), lambda t: F.struct(F.lit(False).alias("layout"), t.alias("value"))))
    seen = nodes.select("host", "node", F.inline(values)).groupBy("host", "node", "layout", "value").agg(F.count("*").alias("n"))
    layout, n = F.col("layout"), F.col("n")
    sums = seen.groupBy("host", "node").agg(
        F.sum(F.when(layout, n)).alias("pages"), F.sum(F.when(layout, n * F.ln(n))).alias("alike"),
        F.avg(F.when(~layout, F.ln(n))).alias("recurring"))
    most = F.ln("pages")
    importance = (LAYOUT_PART * (1 - F.col("alike") / F.col("pages") / most) + (1 - LAYOUT_PART) * (1 - F.col("recurring") / most))
    return sums.select("host", "node", "pages", F.when(F.col("pages") > 1, importance).otherwise(1.0).alias("importance"))


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length ``n_chars`` of each page."""
    pages = pages.select("page_id", "url", "html", host("url").alias("host"))
    template = (style_tree(pages).where((F.col("pages") >= MIN_PAGES) & (F.col("importance") < MIN_IMPORTANCE))
                .groupBy("host").agg(F.collect_list("node").alias("template"))
                .withColumn("lot", F.explode(F.sequence(F.lit(0), F.lit(HOST_LOTS - 1)))))

    @F.arrow_udf("string")
    def texts(html: pa.Array, nodes: pa.Array) -> pa.Array:
        return pa.array([main_text(h.as_py(), frozenset(n.as_py() or ())) for h, n in zip(html, nodes)], pa.string())

    lots = pages.withColumn("lot", F.pmod(F.xxhash64("page_id", "url"), F.lit(HOST_LOTS)).cast("int"))
    found = lots.join(template, ["host", "lot"], "left").select("page_id", "url", texts("html", "template").alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("bigint"))


def run_html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract(read(spark, folder, "pages"))
