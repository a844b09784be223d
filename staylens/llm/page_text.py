"""Main text of web pages, with a style tree for each site.

The pages of a host are merged into a style tree: a node for each element path, with
the presentations (child elements) and contents that pages show at it.  A node that
looks the same and says the same on most pages has a low entropy and so a low
importance.  Branches below a node of low importance are removed from the pages.
With few pages a node keeps most of its importance, so a small site loses little.

An element's role is a prior on the importance of its node.  What is inside ``article``
or ``main`` is likely content, and needs more pages to be removed.  Menus, footers,
forms, adverts, comments and the like, by element name, ``role`` or a word of their
class or id, are likely clutter, and stay only if they hold most of the text on many
pages of the site.  An article inside a form or a layout wrapper is judged by itself;
one inside a menu, footer, aside or comments is not.

Defined results: a null page has an empty text; a page without an address shares
a site with others of that kind; equal pages of a site count once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.session import run_folder

#: Importance below which a branch is removed, and the weight that each further
#: page takes from the assumption that a node matters.
LEAST_IMPORTANCE = 0.3
DECAY = 0.9
#: How far the prior of content holds against equal pages, the importance left to clutter, and
#: the power of its share of the text that gives it back.
CONTENT_PRIOR = 0.2
CLUTTER_PRIOR = 0.1
SHARE_POWER = 4

CONTENT = {"article", "main"}
CLUTTER = {"aside", "button", "canvas", "datalist", "dialog", "fieldset", "footer", "form", "head", "iframe", "menu",
           "nav", "noscript", "object", "script", "select", "style", "svg", "template", "textarea"}
CLUTTER_ROLES = {"alert", "alertdialog", "banner", "complementary", "contentinfo", "dialog", "form", "menu", "menubar",
                 "navigation", "search", "toolbar"}
CLUTTER_WORDS = {"ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment",
                 "comments", "consent", "cookie", "cookies", "disqus", "footer", "menu", "modal", "nav", "navbar",
                 "navigation", "newsletter", "notice", "notices", "popup", "promo", "related", "share", "sharing",
                 "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget"}
#: Elements whose text is not part of the page's prose.
UNREAD = {"button", "canvas", "datalist", "head", "iframe", "noscript", "object", "script", "select", "style", "svg",
          "template", "textarea"}
#: Regions that hold no main text, not even in an ``article``: teasers and single comments are often articles.
REGIONS = {"aside", "footer", "nav", "noscript", "template"}
REGION_ROLES = {"complementary", "contentinfo", "navigation"}
REGION_NAMES = {"footer", "nav", "navigation", "sidebar"}
REGION_WORDS = {"comment", "comments", "disqus", "related"}
#: Class names that begin so tell what else the page has, as ``has-sidebar`` does.
ABOUT_OTHERS = {"has", "no", "with", "without"}
#: Headers of a site are clutter; those inside an article belong to it.
HEADERS = {"header", "masthead"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "img", "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong",
          "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements that end an open one of the same kind (or group) when they begin.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}}
SPACES = regex.compile(r"\s+")
WORDS = regex.compile(r"[a-z]+")


class _Element:
    __slots__ = ("tag", "path", "base", "role", "unread", "region", "content", "children", "texts", "size")

    def __init__(self, tag: str, path: str, base: int = 0, role: str = "", unread: bool = False, region: bool = False,
                 content: bool = False):
        self.tag, self.path, self.base, self.role = tag, path, base, role
        self.unread, self.region, self.content = unread, region, content
        self.children: list[str] = []
        self.texts: list[bytes] = []
        self.size = 0


class _Page(HTMLParser):
    """Blocks of text with their element path, and the nodes of the page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [_Element("", "")]
        self.blocks: list[tuple[str, str, int]] = []  # (text, path, length of the path that doesn't judge it)
        self.nodes: list[tuple[str, str, int, int, int]] = []  # (path, role, presentation, content, characters)
        self.run: list[str] = []

    def end_block(self) -> None:
        text = SPACES.sub(" ", "".join(self.run)).strip()
        self.run = []
        if text:
            element = self.open[-1]
            self.blocks.append((text, element.path, element.base))
            digest = _digest(text.encode("utf-8", "surrogatepass"))
            for e in self.open[1:]:
                if e.tag not in INLINE:
                    e.texts.append(digest)
                    e.size += len(text)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
            if tag in SIBLINGS:
                self.close(SIBLINGS[tag], {"ul", "ol", "dl", "table", "select"} | (set() if tag == "tr" else {"tr"}))
            else:
                self.close({"p"}, CONTENT | CLUTTER | {"div", "section", "td", "th", "li", "blockquote"})
        if tag in VOID:
            if tag == "br":
                self.run.append(" ")
            return
        above, found = self.open[-1], dict(attrs)
        classes = f"{found.get('class') or ''} {found.get('id') or ''}".lower().split()
        names = [w for c in classes for w in WORDS.findall(c)]
        own = {w for c in classes if (words := WORDS.findall(c)) and words[0] not in ABOUT_OTHERS for w in words}
        role = (found.get("role") or "").lower()
        if tag in {"body", "html"}:
            own, classes = set(), []
        elif tag in CONTENT:  # an article's classes often name its topics, so only whole names count
            own = set(classes)
        content = tag in CONTENT or above.content
        own_region = tag in REGIONS or role in REGION_ROLES \
            or not REGION_NAMES.isdisjoint(classes) or not REGION_WORDS.isdisjoint(own)
        region = above.region or own_region
        clutter = own_region or tag in CLUTTER or role in CLUTTER_ROLES \
            or (tag not in CONTENT and not CLUTTER_WORDS.isdisjoint(own)) \
            or (not content and (tag == "header" or not HEADERS.isdisjoint(own)))
        apart = tag in CONTENT and not region
        above.children.append(tag)
        # A line is judged as a whole, so clutter within it is left out here.
        unread = (above.unread and not apart) or tag in UNREAD or (tag in INLINE and clutter)
        path = above.path if tag in INLINE else f"{above.path}/{'.'.join([tag, *names, *WORDS.findall(role)])}"
        self.open.append(_Element(tag, path, len(above.path) if apart else above.base,
                                  "clutter" if clutter else "content" if content else "", unread, region, content))

    def close(self, tags: set[str], fence: set[str]) -> None:
        """End the innermost open element of ``tags`` unless one of ``fence`` stands between."""
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                self.pop_to(i)
                return
            if self.open[i].tag in fence:
                return

    def pop_to(self, i: int) -> None:
        for e in self.open[i:]:
            if e.texts:
                self.nodes.append((e.path, e.role, _number(_digest(" ".join(dict.fromkeys(e.children)).encode())),
                                   _number(_digest(b"".join(e.texts))), e.size))
        del self.open[i:]

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                self.pop_to(i)
                return

    def handle_data(self, data: str) -> None:
        if not self.open[-1].unread:
            self.run.append(data)

    def finish(self, html: str) -> None:
        self.feed(html)
        self.close_all()

    def close_all(self) -> None:
        super().close()
        self.end_block()
        self.pop_to(1)


def _digest(data: bytes) -> bytes:
    return hashlib.blake2b(data, digest_size=8).digest()


def _number(digest: bytes) -> int:
    return int.from_bytes(digest, "big", signed=True)


BLOCKS = "array<struct<text: string, path: string, base: int>>"
NODES = "array<struct<path: string, role: string, style: bigint, content: bigint, share: double>>"
_SCHEMA = pa.schema({
    "page": pa.int64(),
    "blocks": pa.list_(pa.struct({"text": pa.string(), "path": pa.string(), "base": pa.int32()})),
    "nodes": pa.list_(pa.struct({"path": pa.string(), "role": pa.string(), "style": pa.int64(), "content": pa.int64(),
                                 "share": pa.float64()}))})


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The blocks and nodes of each page."""
    for batch in (b.slice(i, 500) for b in batches for i in range(0, b.num_rows, 500)):
        found = []
        for html in batch.column("html").to_pylist():
            page = _Page()
            page.finish(html or "")
            size = sum(len(text) for text, *_ in page.blocks)
            found.append({
                "page": _number(_digest((html or "").encode("utf-8", "surrogatepass"))),
                "blocks": [{"text": t, "path": p, "base": b} for t, p, b in page.blocks],
                "nodes": [{"path": p, "role": r, "style": s, "content": c, "share": n / size}
                          for p, r, s, c, n in dict.fromkeys(page.nodes)]})
        parsed = pa.RecordBatch.from_pylist(found, _SCHEMA)
        yield pa.record_batch({c: batch.column(c) for c in ("id", "url")} | {c: parsed.column(c) for c in _SCHEMA.names})


def _entropy(nodes: DataFrame, value: str) -> DataFrame:
    """(``host``, ``path``, ``pages``, ``value``): the entropy of a node's values, from 0 to 1."""
    counts = nodes.groupBy("host", "path", value).agg(F.count(F.lit(1)).alias("n"))
    sums = counts.groupBy("host", "path").agg(F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("s"))
    pages = F.col("pages").cast("double")
    return sums.select("host", "path", "pages", F.when(pages > 1, (F.log(pages) - F.col("s") / pages) / F.log(pages))
                       .otherwise(1.0).alias(value))


def node_importance(nodes: DataFrame) -> DataFrame:
    """(``host``, ``path``, ``importance``) of the merged style trees.

    ``nodes`` has a row for each page and node.  Both the presentation and the
    content of a node may vary; the one that varies more counts.
    """
    both = _entropy(nodes, "style").drop("pages").join(_entropy(nodes, "content"), ["host", "path"]).join(
        nodes.groupBy("host", "path").agg(F.max("role").alias("role"), F.avg("share").alias("share")), ["host", "path"])
    trust = 1 - F.pow(F.lit(DECAY), F.col("pages") - 1)
    varied = 1 - trust * (1 - F.greatest("style", "content"))
    held = CLUTTER_PRIOR + (1 - CLUTTER_PRIOR) * trust * F.pow("share", F.lit(SHARE_POWER))
    return both.select("host", "path", F.when(F.col("role") == "content", CONTENT_PRIOR + (1 - CONTENT_PRIOR) * varied)
                       .when(F.col("role") == "clutter", held * varied).otherwise(varied).alias("importance"))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """(``id``, ``url``, ``text``) for each row of ``pages``: the blocks of its main text, a line each."""
    spark = pages.sparkSession
    own = pages.select(F.col(id_col).alias("id"),
                       F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    path = run_folder(spark, "page-text")
    own.mapInArrow(_parsed, f"id {own.schema['id'].dataType.simpleString()}, url string, "
                            f"page bigint, blocks {BLOCKS}, nodes {NODES}") \
        .write.option("compression", "zstd").parquet(f"{path}/pages")
    parsed = spark.read.parquet(f"{path}/pages").withColumn("host", F.coalesce(F.expr("try_parse_url(url, 'HOST')"), F.lit("")))
    nodes = parsed.select("host", "page", F.explode("nodes").alias("n")).select("host", "page", "n.*").distinct()
    # Stored, so that Spark knows the size before it plans the join: a small table needs no shuffle of the texts.
    node_importance(nodes).where(f"importance < {LEAST_IMPORTANCE}").groupBy("host").agg(F.collect_list("path").alias("low")) \
        .write.parquet(f"{path}/low")
    low = spark.read.parquet(f"{path}/low").select(F.struct("host").alias("k"), "low")
    return parsed.select(F.struct("host").alias("k"), "id", "url", "blocks").join(low, "k", "left").select("id", "url", F.expr("""
        array_join(transform(filter(blocks, b -> not exists(coalesce(low, array()),
            p -> length(p) > b.base and (b.path = p or startswith(b.path, p || '/')))), b -> b.text), '\\n')""").alias("text"))
