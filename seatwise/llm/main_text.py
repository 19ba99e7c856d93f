"""Main text of web pages, with the parts that a site repeats removed.

Menus, banners and notices are the same on many pages of one site. Every element
subtree of a page is hashed, Spark counts per host on how many pages each hash occurs, and
subtrees found on a good share of a host's pages are deleted. Pages with the same main text
are copies under several addresses and count once, so an article is no template of its own.
On a large site a box may be on a small share of the pages only, those of one section. Containers
with some text, which don't recur by chance, are therefore deleted from a fixed number of
pages on, whatever the site's size; short ones, like a number in a table, need the share, and so do
paragraphs, since many pages may print one licence or quotation. Inside an ``article`` or
``main`` element only containers can be such template parts: a paragraph or heading there is
content however often it is printed.

What is left and still no article text by its role is dropped too: navigation, page headers
and footers, side bars, forms, adverts, notices, reader comments, scripts and styles. A class
name counts as a whole, so ``with-sidebar`` is no side bar, and what is built around the
page's article stays whatever its name. Some sites wrap whole pages in a form: a form, object or header
with most of a page's text is no such part, only its fields and labels are.

If a page marks its article, only that is taken: the ``main`` element or else the longest ``article``.
Other ``article`` elements beside the longest one are teasers of other pages and go.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, MapType, StringType, StructField, StructType

from seatwise.llm import text as T
from seatwise.llm.url_filter import host_and_path
from seatwise.sources.workspace import write_step

MIN_PAGES = 5
MIN_SHARE = 0.1
ENOUGH_PAGES = 50  # without that share, for subtrees of at least so many characters:
LONG = 30

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style textarea title noscript iframe template".split())
_INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup "
    "time tt u var wbr".split()
)
_PROSE = frozenset("p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd pre blockquote table thead tbody tr td th figcaption figure".split())
_ARTICLE = frozenset(("article", "main"))
# An element of the first name ends where one of the others starts inside the same parent.
_ENDS_WITH = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
_DROPPED_TAGS = frozenset("head nav footer aside button select label legend datalist dialog menu svg".split()) | _RAW
_WRAPPERS = frozenset(("form", "object", "header"))  # dropped unless most of the page is inside
_DROPPED_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment commentform commentlist comments consent cookie cookies "
    "disqus footer menu modal nav navbar navigation newsletter notice popup promo related replies respond responses share sidebar social "
    "sponsored subscribe teaser teasers widget".split()
)
# What may stand before and after them in a name, as in site-footer or comments-area.
_BEFORE = "article blog bottom cookies? entry global left main mobile page post primary reader right secondary site sub top user".split()
_AFTER = (
    "area bar block body box button buttons container content form icons inner item items label links? list message notification "
    "overlay panel posts? region section signup text title wrap wrapper"
).split()
_DROPPED_NAME = re.compile("(?:(?:{0}|{1})-)*(?:{1})(?:-(?:{1}|{2}|[0-9]+))*".format(*map("|".join, (_BEFORE, sorted(_DROPPED_NAMES), _AFTER))))
_DROPPED_ROLES = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?>(?:[^>"']|"[^"]*"|'[^']*'|["'])*))(?:>|\Z)""", re.S
)

_PARTS = StructType([StructField("content", LongType()), StructField("subtrees", MapType(LongType(), BooleanType()))])


class Element:
    """An element with its texts and elements in order."""

    __slots__ = ("tag", "names", "parts", "digest", "size", "main", "article")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag = tag
        values = _DROPPED_ROLES.findall(attributes) if "=" in attributes else ()
        self.names = " ".join(v.strip("\"'").lower() for v in values)
        self.parts: list[str | Element] = []
        self.digest: int | None = None  # stays None without any text
        self.size, self.main, self.article = 0, None, None

    def close(self) -> None:
        """Hash the subtree from its name, its texts and the hashes of what it holds, and measure it."""
        inner = [" ".join(p.split()) if isinstance(p, str) else p.digest for p in self.parts]
        if any(inner):
            shape = "\x00".join([self.tag, self.names, *(str(i) for i in inner if i)])
            self.digest = xxhash.xxh64_intdigest(shape.encode("utf-8", "surrogatepass")) - (1 << 63)
        self.measure()

    def measure(self) -> None:
        """Sum up the characters outside of tags that are dropped; find the longest main and article elements inside."""
        self.size, self.main, self.article = 0, None, None
        for part in self.parts:
            if isinstance(part, str):
                self.size += len(" ".join(part.split()))
            elif part.tag not in _DROPPED_TAGS:
                self.size += part.size
                own = part.size and part.tag == "article" and not _names_dropped(part.names)
                self.main = _longer(self.main, part if part.size and part.tag == "main" else part.main)
                self.article = _longer(self.article, part if own else part.article)

    def lead(self) -> Element | None:
        """The longest article of a page, in its main element if it has one."""
        return (self.main or self).article

    def dropped(self, inside: int, page: Element) -> bool:
        """Whether its role makes the element no part of the main text of ``page``.

        ``inside`` is 2 in the page's longest article, 1 elsewhere in its main element, else 0.
        """
        if self.tag in _DROPPED_TAGS:
            return True
        most = 2 * self.size >= page.size and self.size > 0
        if self.tag in _WRAPPERS and not (most or (inside and self.tag == "header")):
            return True
        if self.tag == "article" and inside < 2 and page.lead() not in (None, self):
            return True
        if self.tag in ("html", "body", "main") or not _names_dropped(self.names):
            return False
        # A box of teasers may hold the only article of a page, but not most of its text.
        around_main = self.main is not None and self.main is page.main
        return not (around_main or (most and self.article is not None and self.article is page.lead()))


def _longer(a: Element | None, b: Element | None) -> Element | None:
    return b if a is None or (b is not None and b.size > a.size) else a


def _level(element: Element, inside: int, page: Element) -> int:
    """``inside`` for what ``element`` holds."""
    return 2 if element is page.lead() else max(inside, int(element is page.main))


@lru_cache(10_000)
def _names_dropped(names: str) -> bool:
    """Whether one of the names, each taken as a whole, is that of a part to drop."""
    return any(_DROPPED_NAME.fullmatch(name) for name in names.replace("_", "-").split())


def parse(html: str) -> Element:
    """The element tree of a page; tags that are missing or out of place are put right as browsers do."""
    root = Element("html")
    open_, at = [root], 0

    def close_to(depth: int) -> None:
        while len(open_) > depth:
            open_.pop().close()

    while tag := _MARKUP.search(html, at):
        if tag.start() > at:
            open_[-1].parts.append(unescape(html[at:tag.start()]))
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if tag[1]:
            depth = next((i for i in range(len(open_) - 1, 0, -1) if open_[i].tag == name), 0)
            if depth:
                close_to(depth)
            continue
        if name not in _INLINE:
            for i in range(len(open_) - 1, 0, -1):
                if open_[i].tag == "p" or name in _ENDS_WITH.get(open_[i].tag, ()):
                    close_to(i)
                    break
                if open_[i].tag not in _INLINE:
                    break
        element = Element(name, tag[3])
        open_[-1].parts.append(element)
        if name in _RAW:
            end = re.compile(f"</{name}[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif name not in _VOID:
            open_.append(element)
    if at < len(html):
        open_[-1].parts.append(unescape(html[at:]))
    close_to(0)
    return root


def _deletable(element: Element, in_article: bool) -> bool:
    return element.tag not in _INLINE | _ARTICLE | {"html", "body"} and not (in_article and element.tag in _PROSE)


def subtree_hashes(root: Element) -> dict[int, bool]:
    """Hashes of the subtrees that could belong to a site's template, and whether each is long.

    Parts that go anyway are left out.
    """
    found, waiting = {}, [(root, 0)]
    while waiting:
        element, inside = waiting.pop()
        # Which article is the longest may change without the template, so those beside it are searched too.
        if element.digest is None or (element.tag != "article" and element.dropped(inside, root)):
            continue
        if _deletable(element, inside > 0):
            found[element.digest] = element.size >= LONG and element.tag not in _PROSE
        inside = max(_level(element, inside, root), int(element.tag in _ARTICLE))
        waiting.extend((p, inside) for p in element.parts if isinstance(p, Element))
    return found


def remove_templates(root: Element, templates: frozenset[int] | set[int]) -> None:
    """Take the subtrees in ``templates`` out of a page."""
    elements = [(root, False)]
    for element, inside in elements:
        inside = inside or element.tag in _ARTICLE
        element.parts = [p for p in element.parts if isinstance(p, str) or not (p.digest in templates and _deletable(p, inside))]
        elements.extend((p, inside) for p in element.parts if isinstance(p, Element))
    for element, _ in reversed(elements):
        element.measure()


def main_text(page: str | Element, templates: frozenset[int] | set[int] = frozenset(), every_article: bool = False) -> str:
    """The main text of a page or its tree, one line per block, without the subtrees in ``templates``.

    With ``every_article`` the articles beside the longest one are taken too.
    """
    root = parse(page) if isinstance(page, str) else page
    if templates:
        remove_templates(root, templates)
    # The article counts unless it lies in a part that is dropped.
    has_article, waiting = False, [root]
    while waiting and not has_article:
        element = waiting.pop()
        if not element.dropped(0, root):
            has_article = _level(element, 0, root) > 0
            waiting.extend(p for p in element.parts if isinstance(p, Element))
    blocks, line = [], []

    def end_block() -> None:
        if text := " ".join("".join(line).split()):
            blocks.append(text)
        line.clear()

    # Entries are texts, elements to enter, and None where a block element ends.
    todo: list[tuple[str | Element | None, int]] = [(root, 0)]
    while todo:
        part, inside = todo.pop()
        if part is None:
            end_block()
        elif isinstance(part, str):
            if inside or not has_article:
                line.append(part)
        elif part.tag == "br":
            line.append(" ")
        elif not (_names_dropped(part.names) if every_article and part.tag == "article" else part.dropped(inside, root)):
            within = max(_level(part, inside, root), int(every_article and part.tag == "article"))
            if part.tag not in _INLINE:
                end_block()
                todo.append((None, within))
            todo.extend((p, within) for p in reversed(part.parts))
    end_block()
    return "\n".join(blocks)


@F.arrow_udf(StringType())
def _host(urls: pa.Array) -> pa.Array:
    return pa.array([host_and_path(u)[0] for u in urls.to_pylist()], pa.string())


@F.arrow_udf(_PARTS)
def _parts(pages: pa.Array) -> pa.Array:
    """A hash of the text of each page's articles, and its subtrees."""
    rows = []
    for html in pages.to_pylist():
        root = parse(html or "")
        # The longest article may turn out to be a template, so it alone doesn't tell pages apart.
        content = xxhash.xxh64_intdigest(main_text(root, every_article=True).encode("utf-8", "surrogatepass")) - (1 << 63)
        rows.append({"content": content, "subtrees": list(subtree_hashes(root).items())})
    return pa.array(rows, pa.struct([("content", pa.int64()), ("subtrees", pa.map_(pa.int64(), pa.bool_()))]))


@F.arrow_udf(StringType())
def _main_text(pages: pa.Array, templates: pa.Array) -> pa.Array:
    known = zip(pages.to_pylist(), templates.to_pylist(), strict=True)
    return pa.array([main_text(html or "", frozenset(hashes or ())) for html, hashes in known], pa.string())


def page_templates(
    pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE, enough_pages: int = ENOUGH_PAGES
) -> DataFrame:
    """The template subtrees of every page that has some: host, page (a hash of its html) and hashes.

    A template is on at least ``min_pages`` different pages of its host, and on ``min_share``
    of them or, if it is long, on ``enough_pages``. A page gets only hashes of its own, so
    no row grows with the host.
    """
    parts = pages.select(_host("url").alias("host"), F.xxhash64("html").alias("page"), _parts("html").alias("parts"))
    found = write_step(parts.select("host", "page", "parts.*"), "page-parts")
    subtrees = found.select("host", "page", "content", F.explode("subtrees").alias("hash", "long"))
    counts = subtrees.select("host", "content", "hash", "long").distinct().groupBy("host", "hash", "long").agg(F.count("*").alias("n"))
    hosts = found.select("host", "content").distinct().groupBy("host").agg(F.count("*").alias("pages"))
    enough = (F.col("n") >= min_share * F.col("pages")) | (F.col("long") & (F.col("n") >= enough_pages))
    recurring = counts.where(F.col("n") >= min_pages).join(hosts, "host").where(enough).select("host", "hash")
    # Written first, so that Spark knows its size when it chooses between broadcast and shuffle.
    templates = write_step(recurring, "site-templates")
    return subtrees.join(templates, ["host", "hash"]).groupBy("host", "page").agg(F.collect_set("hash").alias("hashes"))


def extract_main_text(
    pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE, enough_pages: int = ENOUGH_PAGES
) -> DataFrame:
    """The main text of every page.

    Returns page_id, url, text (empty if there is none) and n_chars, its code points; one row
    per row of ``pages``. Character references are decoded, white space inside a block is one
    space, and blocks follow each other on lines of their own. A null page is empty. Pages
    without a host count as one site. Other columns are ignored.
    """
    pages = pages.select("page_id", "url", "html")
    templates = write_step(page_templates(pages, min_pages, min_share, enough_pages), "page-templates")
    return (
        pages.withColumns({"host": _host("url"), "page": F.xxhash64("html")})
        .join(templates, ["host", "page"], "left")
        .select("page_id", "url", _main_text("html", "hashes").alias("text"))
        .withColumn("n_chars", F.length("text").cast("bigint"))
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main texts of the ``pages`` table."""
    return extract_main_text(T.read(spark, root, "pages"))
