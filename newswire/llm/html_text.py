"""Main text of web pages by what the pages of each site have in common.

A page is read as blocks of text, each at its place in the tree of elements.  A block that stands word for word at one
place on nearly all pages of a host belongs to the site's template; what differs from page to page is its
content.  The host also tells whether its articles stand in elements marked as such, and whether elements with
doubtful names are page furniture.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Collection, Iterator
from hashlib import blake2b
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newswire.llm.store import stored

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([A-Za-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*)>", re.S)
CLASS = re.compile(r"\b(?:class|id|role)\s*=\s*[\"']?([^\"'>]*)", re.I)

RAW = {"script", "style", "title", "textarea", "template", "noscript", "iframe", "svg", "object"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark",
          "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img"}
# Elements whose end tag may be left out, and what ends them besides their parent's end.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
             "th": {"td", "th", "tr"}, "option": {"option"}}
# Parts of a page that are never its article: by element, and by a whole name in class, id or role.
ASIDE = RAW | {"nav", "aside", "footer", "form", "button", "select", "head", "menu", "dialog"}
ASIDE_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
               "consent", "cookie", "cookies", "footer", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "notices",
               "popup", "promo", "related", "replies", "share", "sidebar", "social", "sponsored", "subscribe", "widget"}
# Elements that hold or head the article whatever their names say.
NEVER_ASIDE = {"html", "body", "main", "article", "h1", "h2", "h3", "h4", "h5", "h6"}
# Names that only begin with such a word, as related-posts or sidebar-right; the site's pages decide about them.
DOUBTFUL = re.compile(rf"(?:{'|'.join(sorted(ASIDE_NAMES))})[_-]")
CONTAINERS = {"div", "section", "ul", "ol", "dl", "table"}
ARTICLE = {"article", "main"}
TITLE = re.compile(r"<title\b[^>]*>(.*?)</title", re.I | re.S)
# A template's text stands on this share of a host's pages, and on so many at least.
TEMPLATE_SHARE = 0.8
TEMPLATE_PAGES = 3


def events(page: str) -> Iterator[tuple[str, str, bool, str]]:
    """``(kind, value, aside, doubtful)`` in page order, with omitted end tags supplied.

    ``open`` has the element, whether it is an aside, and its doubtful name if it has one; every ``open`` has its
    ``close``.  ``text`` has the text, and ``break`` separates blocks.
    """
    stack: list[str] = []
    at = 0
    while at < len(page):
        token = TOKEN.search(page, at)
        if (token.start() if token else len(page)) > at:
            yield "text", html.unescape(page[at:token.start() if token else len(page)]), False, ""
        if not token:
            break
        at = token.end()
        name = (token[2] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            yield "break", "", False, ""
        if token[1]:
            if name in stack:
                while stack.pop() != name:
                    yield "close", "", False, ""
                yield "close", "", False, ""
            continue
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name in VOID:
            continue
        ends = {"p"} if name not in INLINE and "p" in stack else {k for k, by in CLOSED_BY.items() if name in by}
        while ends & set(stack[-4:]) and not {"table", "ul", "ol", "dl"} & set(stack[-1:]):
            closed = stack.pop()
            yield "close", "", False, ""
            if closed in ends:
                break
        stack.append(name)
        names = " ".join(CLASS.findall(token[3])).lower().split() if token[3] and name not in NEVER_ASIDE else []
        doubtful = next(filter(DOUBTFUL.match, names), "") if name in CONTAINERS else ""
        yield "open", name, name in ASIDE or not ASIDE_NAMES.isdisjoint(names), doubtful
    for _ in stack:
        yield "close", "", False, ""


def blocks(page: str) -> Iterator[tuple[str, int, bool, frozenset[str]]]:
    """``text, place, in_article, doubtful`` of every block outside asides.

    ``place`` stands for the elements around the block, ``doubtful`` has their doubtful names.
    """
    path: list[tuple[int, bool, frozenset[str]]] = [(0, False, frozenset())]
    at = path[0]
    parts: list[str] = []
    skip = 0
    for kind, value, aside, doubtful in events(page):
        if kind == "open":
            place, inside, names = path[-1]
            if value not in INLINE:
                place = crc32(value.encode("utf-8", "surrogatepass"), place)
            path.append((place, inside or value in ARTICLE, names | {doubtful} if doubtful else names))
            skip += bool(skip or aside)
        elif kind == "close":
            path.pop()
            skip -= bool(skip)
        elif kind == "text":
            if not skip:
                at = path[-1]
                parts.append(value)
        elif parts:
            if text := " ".join("".join(parts).split()):
                yield text, *at
            parts = []
    if text := " ".join("".join(parts).split()):
        yield text, *at


def digest(text: str, place: int = 0) -> int:
    """64 bits that are the same in every process."""
    return int.from_bytes(blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8, salt=place.to_bytes(4, "little")).digest(),
                          "little", signed=True)


def survey(page: str) -> dict:
    """What a page tells about its site.

    ``content`` is equal for copies of a page, edited ones included: it stands for the title and the longest block.
    ``chars`` counts text outside elements with doubtful names, ``article_chars`` text in elements marked as an
    article, and ``doubtful`` has the share of the page's text under each doubtful name.
    """
    found = list(blocks(page))
    title = TITLE.search(page)
    longest = max((text for text, *_ in found), key=len, default="")
    under = Counter()
    for text, _, _, names in found:
        for name in names:
            under[name] += len(text)
    whole = sum(len(text) for text, *_ in found)
    return {"content": digest(f"{title[1] if title else ''}\n{longest}"),
            "blocks": list({digest(text, place) for text, place, *_ in found}),
            "chars": sum(len(text) for text, _, _, names in found if not names),
            "article_chars": sum(len(text) for text, _, inside, _ in found if inside),
            "doubtful": [{"name": name, "share": n / whole} for name, n in under.items()]}


def main_text(page: str | None, template: Collection[int] = (), asides: Collection[str] = (), marked: bool = False) -> str:
    """The text of ``page`` without the site's ``template`` and without elements named as in ``asides``.

    With ``marked``, only what stands in elements marked as an article, on pages that have text there.  Text in such elements
    is never taken for the template: articles of one kind may share their headings.
    """
    found = [(text, place, inside) for text, place, inside, names in blocks(page or "") if names.isdisjoint(asides)]
    if marked and any(inside for *_, inside in found):
        found = [block for block in found if block[2]]
    return " ".join(text for text, place, inside in found if inside or not template or digest(text, place) not in template)


def site_templates(pages: DataFrame) -> DataFrame:
    """``host, template, asides, marked`` learned from all ``pages`` (``host, html``), as :func:`main_text` takes them.

    Copies of a page count once, so an article that a host has under many addresses is not taken for its template.  A doubtful
    name is an aside where it holds less than half the text of the pages that have it.
    """
    @F.pandas_udf("content long, blocks array<long>, chars long, article_chars long, doubtful array<struct<name:string,share:double>>")
    def surveyed(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([survey(text) for text in texts],
                            columns=["content", "blocks", "chars", "article_chars", "doubtful"])

    seen = stored(pages.where("html is not null").select("host", surveyed("html").alias("s")).select("host", "s.*"), "surveyed-pages")
    hosts = seen.groupBy("host").agg(
        F.countDistinct("content").alias("n_pages"),
        ((F.avg((F.col("article_chars") > 0).cast("int")) > 0.5)
         & (2 * F.sum("article_chars") >= F.sum("chars"))).alias("marked"))
    recurring = (seen.select("host", "content", F.explode("blocks").alias("block"))
                 .groupBy("host", "block").agg(F.countDistinct("content").alias("n")).where(F.col("n") >= TEMPLATE_PAGES))
    templates = (recurring.join(hosts.select("host", "n_pages"), "host").where(F.col("n") >= TEMPLATE_SHARE * F.col("n_pages"))
                 .groupBy("host").agg(F.collect_list("block").alias("template")))
    asides = (seen.select("host", F.explode("doubtful").alias("d")).groupBy("host", "d.name")
              .agg(F.avg("d.share").alias("share")).where("share < 0.5")
              .groupBy("host").agg(F.collect_list("name").alias("asides")))
    return (hosts.join(templates, "host", "left").join(asides, "host", "left")
            .select("host", F.coalesce("template", F.expr("cast(array() as array<long>)")).alias("template"),
                    F.coalesce("asides", F.expr("cast(array() as array<string>)")).alias("asides"), "marked"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` (``url, html``) plus ``text``, the article of every page; null or empty pages have empty text.

    Pages whose address is null or has no host count as one site.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1), F.lit("")))
    hosted = pages.drop("text").withColumn("_host", host)
    sites = stored(site_templates(hosted.select(F.col("_host").alias("host"), "html")), "site-templates")
    sites = sites.select(*(F.col(c).alias(f"_site_{c}") for c in sites.columns))

    @F.pandas_udf("string")
    def read(texts: pd.Series, template: pd.Series, asides: pd.Series, marked: pd.Series) -> pd.Series:
        return pd.Series([main_text(text, set(t) if text else (), set(a) if text else (), bool(m))
                          for text, t, a, m in zip(texts, template, asides, marked)], dtype=object)

    return (hosted.join(sites, F.col("_host") == F.col("_site_host"), "left")
            .withColumn("text", read("html", "_site_template", "_site_asides", "_site_marked"))
            .drop("_host", *sites.columns))
