"""Main text of web pages by site style trees.

The pages of one host are merged into a tree whose nodes are paths of elements
with their classes.  A node matters if its text (content) or the order of its
child elements (presentation) differs between pages.  Text of a node that does
not matter is part of the site, and is removed from the pages that have just
that text.  Pages with the same body, such as copies of one article, count once.

Menus, adverts and comments can differ on every page, so elements that say what
they are are removed by name as well, unless they hold the article or most of
the page's text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.tables import read_table, staged

LEAST_PAGES = 5  # with different bodies, before a node of a host's tree counts
LEAST_IMPORTANCE = 0.2  # of 1, which stands for a difference on every page
DECAY = 0.9  # each further layout moves this much of the weight from content to presentation
COMMON = 0.1  # share of a node's pages that makes a text the site's

_TOKEN = re.compile(r"<!--.*?(?:-->|$)|<(script|style|template|noscript|textarea|title|svg)\b[^>]*>.*?(?:</\1\s*>|$)|<(/?)([a-zA-Z][^\s/>]*+)((?:\"[^\"]*+\"|'[^']*+'|[^'\">])*+)>|<[!?][^>]*>", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_SPLIT = re.compile(r"[^a-z]+")
#: Elements that continue a line of text.
_INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
_ASIDE = set("aside button dialog footer form head header iframe menu nav object select".split())
#: Words in a class, id or role that name a part of the page beside the article.
_ASIDE_NAMES = set("ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent cookie cookies disqus footer header masthead menu nav navbar navigation newsletter notice popup promo promotion related replies search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
#: Those of them that tell a reader's comment or a teaser from the article where each is an <article>.
_OTHER_ARTICLES = set("comment promo related replies reply teaser".split())
#: Elements whose text is the article's own if they stand in one.
_PROSE = set("blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split())
_CLOSES = {"li": "ul ol menu", "dt": "dl", "dd": "dl", "tr": "table", "td": "tr table", "th": "tr table", "option": "select"}


class Node:
    """An element of a page."""

    __slots__ = ("parent", "tag", "path", "aside", "inside", "own", "layout", "size", "beside", "article")

    def __init__(self, parent: Node | None, tag: str, path: str, aside: bool) -> None:
        self.parent, self.tag, self.path, self.aside = parent, tag, path, aside
        self.inside = tag in ("article", "main") or (parent is not None and parent.inside)
        self.own = self.inside and (tag in _PROSE or (parent is not None and parent.own))
        self.article = (parent and parent.article) or (self if tag == "article" else None)
        self.layout: list[str] = []
        self.size = 0
        self.beside = aside or (parent is not None and parent.beside)


def _parsed(page: str) -> tuple[list[Node], list[tuple[Node, str]]]:
    """The page's elements, parents first, and its lines of text in order."""
    nodes, out, text, at = [Node(None, "", "", False)], [], [], 0
    stack: list[tuple[str, Node]] = []

    def flush() -> None:
        line = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if line:
            out.append((stack[-1][1] if stack else nodes[0], line))

    def close(tag: str, within: str = "") -> None:
        for i in range(len(stack) - 1, -1, -1):
            if stack[i][0] == tag:
                del stack[i:]
                return
            if stack[i][0] in within.split():
                return

    for m in _TOKEN.finditer(page):
        text.append(page[at:m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag not in _INLINE:
            flush()
        elif tag == "br":
            text.append(" ")
        if m[2]:
            close(tag)
            continue
        if tag in _EMPTY:
            continue
        if tag not in _INLINE:
            close("p", "article aside body div section td th li main")
            close(tag, _CLOSES[tag]) if tag in _CLOSES else None
        names = sorted(set(_SPLIT.split(" ".join(_NAMES.findall(m[4])).lower())) - {""}) if m[4] else []
        parent = stack[-1][1] if stack else nodes[0]
        if tag in _INLINE and not names:
            stack.append((tag, parent))
            continue
        aside = (tag in _ASIDE and not (tag == "header" and parent.inside)) or (tag not in ("html", "body", "main") and not (_OTHER_ARTICLES if tag == "article" else _ASIDE_NAMES).isdisjoint(names))
        path = parent.path if tag in _INLINE and tag != "span" else f"{parent.path}>{tag}{'.' if names else ''}{'.'.join(names)}"
        if tag not in _INLINE:
            parent.layout.append(tag)
        nodes.append(Node(parent, tag, path, aside))
        stack.append((tag, nodes[-1]))
    text.append(page[at:])
    flush()
    return nodes, out


def _keep_main_part(nodes: list[Node], lines: list[tuple[Node, str]]) -> None:
    """Take back what names say of elements that hold the article or most of the page's text."""
    for node, line in lines:
        node.size += len(line)
    for node in reversed(nodes[1:]):
        node.parent.size += node.size
    for node in nodes:
        node.aside = node.aside and 2 * node.size <= nodes[0].size
    marked = [n for n in nodes if n.tag == "article" and n.size] or [n for n in nodes if n.tag == "main" and n.size]
    if marked and all(n.beside for n, _ in lines if n.inside):
        article = max(marked, key=lambda n: n.size)
        if article.size >= sum(len(line) for n, line in lines if not n.beside):  # else a teaser beside an unmarked article
            above = article
            while above is not None:
                above.aside, above = False, above.parent
    for node in nodes[1:]:
        node.beside = node.aside or node.parent.beside


def blocks(page: str) -> tuple[int, list[tuple[Node, str]]]:
    """A hash of the page's body, which is the longest text of one node, and the lines that no name removes."""
    nodes, lines = _parsed(page)
    plain = {id(n) for n in nodes if not n.beside}
    if any(n.aside for n in nodes):
        _keep_main_part(nodes, lines)
    lines = [(n, line) for n, line in lines if not n.beside]
    texts: dict[tuple[bool, bool, str], list[str]] = {}
    for node, line in lines:
        texts.setdefault((node.inside, id(node) in plain, node.path), []).append(line)
    body = max(texts, key=lambda k: (k[:2], sum(map(len, texts[k]))), default=None)
    return xxhash.xxh3_64_intdigest("\n".join(texts.get(body, ()))), lines


def _main_part(lines: list[tuple[Node, str]]) -> list[tuple[Node, str]]:
    """The lines that the page marks as its article or main part, if it marks any.

    Where several blocks of one element outside all articles say more than twice
    as much as any article, they are the story, and the articles are teasers.
    """
    articles: dict[int, int] = {}
    others: dict[int, list[int]] = {}
    for node, line in lines:
        if node.article:
            articles[id(node.article)] = articles.get(id(node.article), 0) + len(line)
        else:
            others.setdefault(id(node.parent if node.tag in _PROSE else node), []).append(len(line))
    if articles and max((sum(n) for n in others.values() if len(n) > 1), default=0) > 2 * max(articles.values()):
        lines = [(n, line) for n, line in lines if n.article is None]
    marked = any(n.inside for n, _ in lines)
    return [(n, line) for n, line in lines if n.inside >= marked]


def _site_keys(lines: list[tuple[Node, str]]) -> dict[str, int]:
    """Per path whose text may be the site's: a hash of the path and its text."""
    texts: dict[str, xxhash.xxh3_64] = {}
    for node, line in lines:
        if not node.own:
            texts.setdefault(node.path, xxhash.xxh3_64(node.path)).update("\n" + line)
    return {path: h.intdigest() for path, h in texts.items()}


def _signed(values: list[int]) -> pa.Array:
    return pa.array(np.array(values, np.uint64).view(np.int64))


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per page and node with text: hashes of the page's body, of the node's text and of its layout."""
    for batch in batches:
        hosts, paths, bodies, keys, layouts = [], [], [], [], []
        for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
            body, lines = blocks(page or "")
            found = _site_keys(lines)
            layout = {n.path: ">".join(n.layout) for n, _ in reversed(lines) if n.path in found}
            hosts += [host] * len(found)
            paths += found
            bodies += [body] * len(found)
            keys += found.values()
            layouts += [xxhash.xxh3_64_intdigest(layout[path]) for path in found]
        yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(paths, pa.string()), _signed(bodies), _signed(keys), _signed(layouts)], ["host", "path", "body", "key", "layout"])


def site_texts(pages: DataFrame) -> DataFrame:
    """(host, keys): the texts that each host puts on its pages, as hashes of node and text."""
    count, text = F.col("count"), F.col("kind") == "key"
    nodes = pages.select("host", "html").mapInArrow(_nodes, "host string, path string, body long, key long, layout long")
    once = nodes.groupBy("host", "path", "body").agg(F.min("key").alias("key"), F.min("layout").alias("layout"))
    same = staged(once.unpivot(["host", "path"], ["key", "layout"], "kind", "value").groupBy("host", "path", "kind", "value").count(), "site_nodes")
    tree = same.groupBy("host", "path").agg(
        F.sum(F.when(text, count)).alias("pages"), F.sum(F.when(text, count * F.log(count))).alias("content"),
        F.sum(F.when(~text, count * F.log(count))).alias("presentation"), F.sum(F.when(~text, 1)).alias("layouts")).where(F.col("pages") >= LEAST_PAGES)
    content, presentation = ((F.log("pages") - F.col(c) / F.col("pages")) / F.log("pages") for c in ("content", "presentation"))
    weight = F.pow(F.lit(DECAY), F.col("layouts") - 1)
    site = tree.where((1 - weight) * presentation + weight * content < LEAST_IMPORTANCE).select("host", "path", "pages")
    common = same.where(text & (count > 1)).join(site, ["host", "path"]).where(count >= COMMON * F.col("pages"))
    return common.groupBy("host").agg(F.collect_set("value").alias("keys"))


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for page, keys in zip(batch.column("html").to_pylist(), batch.column("keys").to_pylist(), strict=True):
            lines = blocks(page or "")[1]
            site = set(keys or ())
            gone = {path for path, key in _site_keys(lines).items() if (key - (1 << 64) if key >> 63 else key) in site} if site else ()
            out.append("\n".join(line for _, line in _main_part([(n, line) for n, line in lines if n.own or n.path not in gone])))
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(out, pa.string()), pa.array([len(t) for t in out], pa.int64())], ["page_id", "url", "text", "n_chars"])


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row of ``pages`` (``page_id``, ``url``, ``html``).

    Blocks stand on lines of their own, with white space inside them made
    single spaces.  If a page marks its article, only that is taken, unless
    most is said outside it.  A null or
    empty page gives an empty text; pages without a url form one host.
    Repeated rows are separate pages, and other columns are ignored.  The
    sites' texts are a table of their own, so that Spark can broadcast them if
    they are few and split a host with many pages otherwise.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    rows = rows.withColumn("host", F.coalesce(F.lower(F.regexp_extract("url", r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/@]*@)?([^/:?#]+)", 1)), F.lit("")))
    return rows.join(staged(site_texts(rows), "site_texts"), "host", "left").select("page_id", "url", "html", "keys").mapInArrow(_extracted, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What does each web page say, apart from what its site puts around it?"""
    return main_texts(read_table(spark, data_dir, "pages"))
