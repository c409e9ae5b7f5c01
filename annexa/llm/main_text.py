"""Main text of web pages by site style trees.

Pages of one host are merged into one tree of nodes: tags with their classes under their parents.
For each node the entropy of how it is built (how many blocks it holds) and of what it says, over
the host's pages, gives its importance.  A menu or notice that looks and reads the same on every
page has almost none, and is removed from each page.  Standing in an article or main element raises
a node's importance.  Nodes that markup names as menus, footers, forms, adverts or comments are
removed everywhere, as entropy can't tell a menu that changes with each page from text; but not
those around the article or most of the page's text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annexa.llm.common import stored
from annexa.operators.ranking import broadcast_if_small
from annexa.sources.tables import read_table

MIN_IMPORTANCE = 0.2
MIN_PAGES = 5
SMALL_TABLE = 100_000

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr".split())
SKIPPED = set("aside button dialog footer head iframe menu nav noscript object script select style svg template "
              "textarea title".split())
# Words in a class, id or role that name a part of the page that isn't its article.
BOILERPLATE = set("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary "
                  "consent contentinfo cookie cookies disqus footer header masthead menu nav navbar navigation "
                  "newsletter notice notices popup promo related respond share sharing sidebar social sponsor sponsored "
                  "subscribe toolbar widget".split())
# Those whose text can be longer than the page's own.
ASIDES = set("ad ads advert advertisement adverts comment comments consent cookie cookies disqus newsletter popup promo "
             "respond sponsor sponsored".split())
# End tags that authors may leave out: what a start tag ends, and where the search for it stops.
_TABLE = {"table"}
_CELLS = ({"td", "th"}, _TABLE)
_PARTS = ({"tbody", "thead", "tfoot"}, _TABLE)
_TERMS = ({"dt", "dd"}, {"dl"})
_PARAGRAPH = ({"p"}, {"table", "td", "th", "caption", "button", "object", "template"})
ENDS = {tag: _PARAGRAPH for tag in "address article aside blockquote center details div dl fieldset figure footer form h1 h2 h3 h4 "
        "h5 h6 header hr main menu nav ol p pre section table ul".split()}
ENDS |= {"li": ({"li"}, {"ol", "ul", "menu"}), "td": _CELLS, "th": _CELLS, "tr": ({"tr"}, _TABLE), "dt": _TERMS, "dd": _TERMS,
         "tbody": _PARTS, "thead": _PARTS, "tfoot": _PARTS, "option": ({"option"}, {"select"})}
_NAMES = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Names such as has-sidebar, noFooter or ad-free tell what stands beside or inside a node, not what it is.
_BESIDES = re.compile(r"(?<![\w-])(?:has|no|with|without)(?:[-_]|(?=[A-Z]))[\w-]*|\w+[-_]free\b")


class _Open(NamedTuple):
    tag: str
    node: str = ""
    skipped: bool = False
    article: bool = False  # in an article or main element
    linked: bool = False
    named: int = 0  # innermost node that looks like boilerplate, 0 for none
    articles: tuple[int, ...] = ()


class _Page(HTMLParser):
    """Collects the pieces of every block, and the nodes that look like boilerplate.

    Which of these are boilerplate is known only at the end: not those around the article or most
    of the page's text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [_Open("")]
        self.blocks: list[tuple[_Open, list[tuple[int, str]]]] = []
        self.pieces: list[tuple[int, str]] = []
        self.outer, self.aside, self.length = [0], [False], [0]  # of each named node; length without links
        self.articles: list[list] = []  # in main, is main, length, named node around it

    def flush(self) -> None:
        if self.pieces:
            self.blocks.append((self.at, self.pieces))
            self.pieces = []

    def parse_marked_section(self, i, report=1):
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:  # an unknown section, which browsers take for a comment
            return self.parse_bogus_comment(i)

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self.flush()
            ended, within = ENDS.get(tag, ((), ()))
            for i in range(len(self.open) - 1, 0, -1) if ended else ():
                if self.open[i].tag in ended:
                    del self.open[i:]
                    break
                if self.open[i].tag in within:
                    break
        elif tag == "br" and self.pieces:
            self.pieces.append((self.open[-1].named, " "))
        if tag in VOID:
            return
        _, node, skipped, article, linked, named, articles = self.open[-1]
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        words = {w.lower() for w in _NAMES.findall(_BESIDES.sub(" ", names))} if names else set()
        if tag in ("article", "main"):
            article = True
            if not skipped and ASIDES.isdisjoint(words):
                inside = tag == "main" or any(self.articles[i][0] for i in articles)
                articles = (*articles, len(self.articles))
                self.articles.append([inside, tag == "main", 0, named])
        skipped = (skipped or tag in SKIPPED or (tag == "header" and not article)
                   or (tag == "label" and any(x.tag == "form" for x in self.open)))
        if not skipped and (tag == "form" or (tag not in ("html", "body", "article", "main")
                                              and not BOILERPLATE.isdisjoint(words))):
            self.outer.append(named)
            self.aside.append(not ASIDES.isdisjoint(words))
            self.length.append(0)
            named = len(self.outer) - 1
        if tag not in INLINE:
            node = f"{node}/{tag}" + (f".{names}" if names else "")
        self.open.append(_Open(tag, node, skipped, article, linked or tag == "a", named, articles))

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.flush()
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                break
            if tag in INLINE and self.open[i].tag not in INLINE:
                break

    def handle_data(self, data):
        at = self.open[-1]
        if not at.skipped:
            if not self.pieces:
                self.at = at
            self.pieces.append((at.named, data))
            if not at.linked:
                length = len(data.strip())
                self.length[at.named] += length
                for i in at.articles:
                    if self.articles[i][3] == at.named:
                        self.articles[i][2] += length

    def kept(self) -> list[bool]:
        """Whether the text right inside each named node belongs to the page, 0 being the page."""
        around = set()
        mains = [a for a in self.articles if a[1]]
        articles = [a for a in self.articles if not a[1] and (a[0] or not mains)]
        for group in (mains, articles):
            if group:
                at = max(group, key=lambda a: a[2])[3]
                while at:
                    around.add(at)
                    at = self.outer[at]
        total, own, whole = sum(self.length), self.length.copy(), self.length.copy()
        keeps = [True] * len(own)
        for i in range(len(own) - 1, 0, -1):
            keeps[i] = i in around or (not self.aside[i] and own[i] > total - whole[i])
            whole[self.outer[i]] += whole[i]
            own[self.outer[i]] += own[i] if keeps[i] else 0
        for i in range(1, len(own)):
            keeps[i] = keeps[i] and keeps[self.outer[i]]
        return keeps


def page_blocks(html: str) -> list[tuple[str, bool, str]]:
    """(node, in an article, text) of the page's blocks in order, without named boilerplate."""
    page = _Page()
    page.feed(html)
    page.close()
    page.flush()
    kept = page.kept()
    texts = ((at, " ".join("".join(t for named, t in pieces if kept[named]).split())) for at, pieces in page.blocks)
    return [(at.node, at.article, text) for at, text in texts if text]


_FIELDS = ("content long, blocks array<struct<node:string,text:string>>, "
           "nodes array<struct<node:string,article:boolean,blocks:int,content:long>>")


def _hash(texts: list[str]) -> int:
    return xxhash.xxh64_intdigest("\n".join(texts)) - (1 << 63)


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block = pa.list_(pa.struct([("node", pa.string()), ("text", pa.string())]))
    stat = pa.list_(pa.struct([("node", pa.string()), ("article", pa.bool_()), ("blocks", pa.int32()),
                               ("content", pa.int64())]))
    for batch in batches:
        for start in range(0, batch.num_rows, 200):
            part = batch.slice(start, 200)
            contents, blocks, nodes = [], [], []
            for html in pc.fill_null(part.column("html"), "").to_pylist():
                found = page_blocks(html)
                contents.append(_hash([t for _, _, t in found]))
                blocks.append([{"node": n, "text": t} for n, _, t in found])
                texts: dict[tuple[str, bool], list[str]] = {}
                for node, article, text in found:
                    texts.setdefault((node, article), []).append(text)
                nodes.append([{"node": n, "article": a, "blocks": len(t), "content": _hash(t)}
                              for (n, a), t in texts.items()])
            yield pa.RecordBatch.from_arrays(
                [part.column("page_id"), part.column("url"), part.column("host"), pa.array(contents, pa.int64()),
                 pa.array(blocks, block), pa.array(nodes, stat)],
                names=["page_id", "url", "host", "content", "blocks", "nodes"])


def node_importance(pages: DataFrame) -> DataFrame:
    """host, node, pages and importance, from 0 to 1, of every node in the style trees of ``pages``
    (host, content, nodes).  It is the larger of two entropies, of the node's number of blocks and of
    its content, as shares of the most that so many pages can have; inside an article or main element
    its square root, which is higher.  Pages of the same content count once, as copies of a page say
    nothing about its parts."""
    c = F.col("_c")
    by_content = (pages.dropDuplicates(["host", "content"]).select("host", F.explode("nodes").alias("_n"))
                  .groupBy("host", "_n.node", "_n.article", "_n.blocks", "_n.content").agg(F.count("*").alias("_c")))
    by_shape = (by_content.groupBy("host", "node", "article", "blocks")
                .agg(F.sum(c).alias("_c"), F.sum(c * F.log(c)).alias("_content")))
    entropy = lambda total: F.log("pages") - F.col(total) / F.col("pages")
    share = F.greatest(F.lit(0.0), F.coalesce(F.try_divide(F.greatest(entropy("_content"), entropy("_shape")), F.log("pages")),
                                              F.lit(1.0)))
    return (by_shape.groupBy("host", "node", "article").agg(F.sum(c).alias("pages"), F.sum("_content").alias("_content"),
                                                            F.sum(c * F.log(c)).alias("_shape"))
            .select("host", "node", "pages", F.when(F.col("article"), F.sqrt(share)).otherwise(share).alias("importance")))


def main_texts(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every row of ``pages`` (page_id, url, html).

    Blocks stand in page order, one a line, white space inside them as single spaces.  A missing
    or empty page, or one of boilerplate alone, has the empty text.  Pages without a host are one
    site.  Repeated rows give repeated results; other columns don't matter."""
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", host.alias("host"), "html")
    parsed = stored(rows.mapInArrow(_parsed, f"page_id long, url string, host string, {_FIELDS}"), "main-text-blocks")
    removed = (node_importance(parsed.select("host", "content", "nodes"))
               .where((F.col("pages") >= MIN_PAGES) & (F.col("importance") < MIN_IMPORTANCE))
               .groupBy(F.col("host").alias("_host")).agg(F.collect_list("node").alias("_removed")))
    removed = stored(removed, "main-text-removed")
    left = F.filter("blocks", lambda b: ~F.coalesce(F.array_contains("_removed", b["node"]), F.lit(False)))
    text = F.array_join(F.transform(left, lambda b: b["text"]), "\n")
    return (parsed.drop("nodes").join(broadcast_if_small(removed, SMALL_TABLE), F.col("host") == F.col("_host"), "left")
            .select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long")))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of all pages."""
    return main_texts(read_table(spark, tables_dir, "pages"))
