"""Extracts the main text of web pages by the layouts that the pages of a host share.

A single page may mislead: a short article next to a long sidebar looks like a page about the sidebar. So each page's
containers are scored by the prose they hold, and the path of the best one, made of tags and classes without numbers,
is one vote. Votes are counted per host in Spark. Then every page is read again and gives the text at its host's winning
paths. Menus, headers, footers, sidebars, notices, adverts, forms and reader comments are left out by their tags and
the words in their classes.
"""

from __future__ import annotations

import html
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.llm.text_arrays import pieces
from pitwall.session import cut_lineage

#: The share of a host's votes that makes a path one of its layouts.
LAYOUT_SHARE = 0.25
#: A container is left for an inner one that holds this share of its prose, or half of it if its name says that it is the text.
INNER_SHARE = 0.6

#: A comment, a tag with its attributes, or a declaration. Each ends with the page at the latest.
MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))"""
    r"""|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?)*+)(?:>|\Z)"""
    r"""|[!?/][^>]*+(?:>|\Z))""", re.DOTALL)
ATTRIBUTE = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.IGNORECASE)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

#: Elements without content, those whose content is no markup, and those that do not end a line of text.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style title textarea iframe noembed noframes noscript xmp".split())
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
#: Elements that can hold a page's main text, and those that never belong to it.
CONTAINERS = set("html body div section article main center table tbody tr td".split())
ASIDE = set("nav footer aside form label legend button select svg template dialog menu header".split())
#: Elements whose end tag may be left out before another one.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}, "option": {"option"}}

#: Words in the names of parts that are not the main text, and in those of parts that are.
ASIDE_WORDS = set("""
    ad ads adv advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment commentlist comments consent cookie
    cookies discussion disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice notification outbrain
    overlay pager pagination popup promo promoted recommended related replies reply respond search share sharing sidebar sidenav signup
    skip social sponsor sponsored subscribe subscription taboola toolbar topbar widget
""".split())
TEXT_WORDS = set("article content entry main post story text".split())
#: Words that turn a name into a statement about the whole page, such as ``has-sidebar``.
ABOUT = {"has", "with", "no", "without"}


class Container:
    """An element of a page.

    ``key`` is the same for elements at the same path, ``aside`` tells that it is not the main text, ``named`` that its
    name says it is, and ``prose`` counts its characters outside links.
    """

    __slots__ = ("parent", "tag", "label", "key", "aside", "named", "paragraph", "in_text", "prose")

    def __init__(self, parent: Container | None, tag: str, label: str, aside: bool = False, named: bool = False) -> None:
        self.parent, self.tag, self.label, self.aside, self.named, self.prose = parent, tag, label, aside, named, 0
        self.key = hash((parent.key if parent else 0, label))
        #: The innermost open paragraph, which the next block ends, and whether an article or main part is open.
        self.paragraph = self if tag == "p" else parent.paragraph if parent and tag in INLINE else None
        self.in_text = tag in ("article", "main") or bool(parent and parent.in_text)


@lru_cache(maxsize=1 << 14)
def describe(tag: str, attributes: str) -> tuple[str, bool, bool]:
    """An element's name in a path, whether its names say that it is beside the main text, and whether they say that it is the text."""
    names = [(kind.lower(), name) for kind, *values in ATTRIBUTE.findall(attributes) for name in "".join(values).split()]
    classes = sorted({re.sub(r"\d+", "#", name) for kind, name in names if kind == "class"})
    aside = text = False
    for _, name in names:
        words = [w.lower() for w in WORD.findall(name)]
        said = set() if ABOUT & set(words) else set(words)
        # An article may be named for what follows it; one that is itself a comment has no other word in its name.
        aside |= bool(said & ASIDE_WORDS) and tag not in ("html", "body", "main") and (tag != "article" or len(words) == 1)
        text |= bool(said & TEXT_WORDS)
    return ".".join([tag, *classes]), aside, text or tag in ("article", "main")


@lru_cache(maxsize=None)
def _end_of(tag: str) -> re.Pattern:
    return re.compile(rf"</{re.escape(tag)}(?=[\s/>]|\Z)", re.IGNORECASE)


class Page:
    """The containers of a page, each after its parent, and its blocks of text with the container of each."""

    def __init__(self, source: str) -> None:
        root = Container(None, "html", "html")
        self.containers, self.blocks = [root], []
        self._stack, self._open, self._line, self._links = [root], {}, [], 0
        at = 0
        while found := MARKUP.search(source, at):
            self._add(source[at : found.start()])
            at = found.end()
            end, tag = found[1], (found[2] or "").lower()
            if not tag:
                continue
            if end:
                self._close(tag)
            elif tag in RAW:
                stop = _end_of(tag).search(source, at)
                at = stop.start() if stop else len(source)
            else:
                self._start(tag, found[3])
        self._add(source[at:])
        self._end_line()
        for container in self.containers[1:]:
            container.aside |= container.parent.aside
        for container, text, prose in self.blocks:
            container.prose += 0 if container.aside else prose
        for container in reversed(self.containers[1:]):
            container.parent.prose += container.prose

    def _add(self, text: str) -> None:
        if text:
            text = html.unescape(text) if "&" in text else text
            self._line.append(text)
            self._links += len(text) if self._open.get("a") else 0

    def _end_line(self) -> None:
        if self._line:
            text = " ".join("".join(self._line).split())
            if text:
                self.blocks.append((self._stack[-1], text, max(0, len(text) - self._links)))
            self._line = []
        self._links = 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._line.append(" ")
        if tag in VOID or tag in ("html", "head"):
            return
        top = self._stack[-1]
        label, aside, named = describe(tag, attributes)
        aside = aside or (tag in ASIDE and not (tag == "header" and top.in_text))
        if tag not in INLINE:
            self._end_line()
            if top.paragraph:
                self._pop_to(top.paragraph)
            while self._stack[-1].tag in ENDS.get(tag, ()):
                self._pop_to(self._stack[-1])
            top = self._stack[-1]
        elif aside:
            self._end_line()
        if tag in ("article", "main", "h1"):
            # A form around the whole page is no form beside the text.
            for container in self._open.get("form", ()):
                container.aside = False
        element = Container(top, tag, label, aside, named)
        self.containers.append(element)
        self._stack.append(element)
        self._open.setdefault(tag, []).append(element)

    def _close(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_line()
        if self._open.get(tag):
            element = self._open[tag][-1]
            if element.aside:
                self._end_line()
            self._pop_to(element)

    def _pop_to(self, element: Container) -> None:
        """Close an open element and all inside it."""
        while True:
            closed = self._stack.pop()
            self._open[closed.tag].pop()
            if closed is element:
                return

    def best(self) -> Container | None:
        """The innermost container that still holds most of the page's prose; none if it has no prose."""
        heaviest: dict[int, tuple[float, Container]] = {}
        for container in self.containers[1:]:
            if container.tag in CONTAINERS and container.prose:
                weight = container.prose * (2 if container.named else 1)
                if weight > heaviest.get(id(container.parent), (0, None))[0]:
                    heaviest[id(container.parent)] = (weight, container)
        at = self.containers[0]
        if not at.prose:
            return None
        while at.tag != "article" and id(at) in heaviest and heaviest[id(at)][0] >= INNER_SHARE * at.prose:
            at = heaviest[id(at)][1]
        return at

    def text(self, keys: set[int]) -> str:
        """The text in containers at the given paths, without what is beside it."""
        inside = set()
        for container in self.containers:
            if container.key in keys or id(container.parent) in inside:
                inside.add(id(container))
        return " ".join(text for container, text, _ in self.blocks if id(container) in inside and not container.aside)


def path_of(container: Container) -> str:
    labels = []
    while container:
        labels.append(container.label)
        container = container.parent
    return "/".join(reversed(labels))


def key_of(path: str) -> int:
    """The ``key`` of containers at a path; the same only within one process."""
    key = 0
    for label in path.split("/"):
        key = hash((key, label))
    return key


def main_text(source: str, layouts: list[str]) -> str:
    """A page's text: at its own best container if the host has that layout, else at the host's first one that has text here."""
    page = Page(source)
    best = page.best()
    if best is None:
        return ""
    keys = [key_of(path) for path in layouts]
    if best.key not in keys:
        for key in keys:
            if text := page.text({key}):
                return text
    return page.text({best.key})


@F.arrow_udf(T.StringType())
def best_path(pages: pa.Array) -> pa.Array:
    """The path of the container with the main text, as one page shows it; null for pages without prose."""
    found = (Page(source).best() for piece in pieces(pages) for source in piece.to_pylist())
    return pa.array([path_of(best) if best else None for best in found], pa.string())


@F.arrow_udf(T.StringType())
def text_at(pages: pa.Array, layouts: pa.Array) -> pa.Array:
    """:func:`main_text` of a column."""
    sources = (source for piece in pieces(pages) for source in piece.to_pylist())
    return pa.array([main_text(source, paths or []) for source, paths in zip(sources, layouts.to_pylist())], pa.string())


def host_of(url: Column) -> Column:
    """The host in a URL in lower case, null without one."""
    return F.nullif(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def host_layouts(pages: DataFrame, share: float = LAYOUT_SHARE) -> DataFrame:
    """The paths that at least ``share`` of a host's pages vote for: ``host, layouts``, the most frequent first.

    Pages without a host or without prose do not vote. Votes are added up in each task first, so a host with most of
    the pages costs no more than any other.
    """
    votes = pages.select(host_of(F.col("url")).alias("host"), "html").where("host IS NOT NULL").select("host", best_path("html").alias("path"))
    votes = cut_lineage(votes.where("path IS NOT NULL").groupBy("host", "path").agg(F.count("*").alias("n")), "layout-votes")
    total = votes.groupBy("host").agg(F.sum("n").alias("total"))
    winners = votes.join(total, "host").where(F.col("n") >= share * F.col("total"))
    ranked = F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("n"), "path")))
    return winners.groupBy("host").agg(ranked.getField("path").alias("layouts"))


def extract_main_text(pages: DataFrame, layouts: DataFrame | None = None, into: str = "main_text") -> DataFrame:
    """``pages`` (url, html, and any others) with their main text in the column ``into``, which replaces one of that name.

    ``layouts`` are those of :func:`host_layouts`, by default learned from ``pages`` themselves. White space within a
    block of text becomes one space, and so does each border between blocks. Pages without text, with null or empty
    HTML, give an empty string. Pages without a host, or whose host's layouts they lack, go by their own best container.
    """
    layouts = cut_lineage(layouts or host_layouts(pages), "layouts").select(F.col("host").alias("_host"), F.col("layouts").alias("_layouts"))
    rows = pages.select(F.struct("*").alias("_page")).withColumn("_url_host", host_of(F.col("_page.url")))
    found = rows.join(layouts, F.col("_url_host") == F.col("_host"), "left")
    return found.select("_page.*", text_at("_page.html", "_layouts").alias("_main_text")).select(*[c for c in pages.columns if c != into], F.col("_main_text").alias(into))


def run_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page: ``page_id, url, text, n_chars``."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages, into="text").select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
