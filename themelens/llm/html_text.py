"""Main text of web pages, from the container that the pages of a host agree on."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from themelens.operators.partitioning import broadcast_if_small
from themelens.session import stored

# A comment, a whole element whose content is no markup, a declaration, or a tag. Each of them
# ends with the page if it is never closed.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|title|iframe|svg|select|button|object)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*+(?:>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)"
    r"|</?[a-z][^>]*+(?:>|\Z)", re.I | re.S)
_ATTRIBUTE = re.compile(r"(?:^|\s)(class|id|role|hidden|aria-hidden)\s*(?:=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.I)

#: A path names a container and so many levels above it, less one.
PATH_LEVELS = 12
#: Elements that start and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre search section summary table tbody "
    "td tfoot th thead tr ul".split())
HEADINGS = frozenset("h1 h2 h3".split())
NEARLY_ALL = 0.9
LEAST_SHARE = 0.2
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An opening tag ends the nearest open element of these names, unless a container lies between.
IMPLIED_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
                "th": {"td", "th"}, "option": {"option"}}
SCOPES = frozenset("article aside body div footer form header main nav ol section table ul dl".split())
#: Elements that can stand in a head; any other one ends it, as does text.
HEAD_CONTENT = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: Elements that never belong to the main text.
DROPPED = frozenset("aside dialog fieldset footer form head input menu nav search".split())
DROPPED_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
#: Words in a class or id that mark what surrounds an article.
DROPPED_NAMES = frozenset(
    "ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies copyright disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notices overlay pager "
    "pagination paywall popup promo promotion recommended related replies reply respond share sharing sidebar signup skip "
    "social sponsor sponsored subscribe subscription toolbar topbar widget widgets".split())
#: Words that say nothing about the content of what they name.
PLAIN_NAMES = frozenset(
    "area bar block body bottom box btn button buttons col column container content entry footer form group header inline inner "
    "item items left link links list main message mid middle outer page post reader right row section site slot text thread top "
    "unit user users wrap wrapper".split())
#: Elements, roles and names that mark the article itself.
MAIN_NAMES = frozenset("article articlebody content entry main maincontent post story".split())


@dataclass
class _Node:
    tag: str
    path: str
    parent: int
    dropped: bool
    main: bool
    #: Dropped by its name alone, if its text turns out to be mostly links.
    doubtful: bool = False
    chars: int = 0
    linked: int = 0
    headings: int = 0
    #: Text outside links that stands directly in this container, in no box of its own.
    loose: int = 0


@dataclass
class Page:
    """Containers of a page and its blocks of text, each with the container it lies in."""
    nodes: list[_Node] = field(default_factory=lambda: [_Node("", "", -1, False, False)])
    blocks: list[tuple[int, str]] = field(default_factory=list)


def _words(value: str) -> list[str]:
    """Parts of a class or id: ``mainContent site-nav_2`` gives main, content, site, nav."""
    return re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", value).lower())


def parse_page(source: str) -> Page:
    """Read a page once, from start to end, with unclosed and misplaced tags put up with."""
    page, stack, links = Page(), [0], 0
    text: list[str] = []
    linked = 0

    def flush() -> None:
        nonlocal linked
        block = " ".join(html.unescape("".join(text)).split())
        text.clear()
        node = stack[-1]
        if block and not page.nodes[node].dropped:
            page.blocks.append((node, block))
            page.nodes[node].chars += len(block)
            page.nodes[node].linked += min(linked, len(block))
            page.nodes[node].headings += page.nodes[node].tag in HEADINGS
        linked = 0

    def leave(names: set[str] | frozenset[str], within: frozenset[str] = frozenset()) -> None:
        for i in range(len(stack) - 1, 0, -1):
            tag = page.nodes[stack[i]].tag
            if tag in names:
                del stack[i:]
                return
            if tag in within:
                return

    def end_head() -> None:
        if page.nodes[stack[-1]].tag == "head":
            flush()
            stack.pop()

    at = 0
    for m in _MARKUP.finditer(source):
        if m.start() > at:
            piece = source[at:m.start()]
            if not piece.isspace():
                end_head()
            text.append(piece)
            linked += len(piece) if links else 0
        at = m.end()
        tag = (m[3] or "").lower()
        if tag and not m[2] and tag not in HEAD_CONTENT:
            end_head()
        if tag == "a":
            links = 0 if m[2] else 1
        elif tag == "br":
            text.append(" ")
        elif tag in BLOCKS:
            flush()
            links = 0
            if m[2]:
                leave({tag})
                continue
            leave({"p"}, SCOPES)
            if tag in IMPLIED_ENDS:
                leave(IMPLIED_ENDS[tag], SCOPES)
            if tag in VOID:
                continue
            stack.append(len(page.nodes))
            page.nodes.append(_node(page.nodes[stack[-2]], stack[-2], tag, m[4]))
    if source[at:].strip():
        end_head()
    text.append(source[at:])
    flush()
    _add_up(page)
    return page


def _add_up(page: Page) -> None:
    """Settle which doubtful containers go, and add the figures of each container to those around it."""
    if any(n.doubtful for n in page.nodes):
        chars, linked = [n.chars for n in page.nodes], [n.linked for n in page.nodes]
        for i in range(len(page.nodes) - 1, 0, -1):  # children come after their parents
            chars[page.nodes[i].parent] += chars[i]
            linked[page.nodes[i].parent] += linked[i]
        for i, node in enumerate(page.nodes):
            node.dropped |= (node.doubtful and 2 * linked[i] >= chars[i]) or (i > 0 and page.nodes[node.parent].dropped)
            if node.dropped:
                node.chars = node.linked = node.headings = 0
        page.blocks = [(i, text) for i, text in page.blocks if not page.nodes[i].dropped]
    for i in range(len(page.nodes) - 1, 0, -1):
        node, box = page.nodes[i], i
        while box and page.nodes[box].tag not in SCOPES:
            box = page.nodes[box].parent
        page.nodes[box].loose += node.chars - node.linked
    for node in reversed(page.nodes[1:]):
        page.nodes[node.parent].chars += node.chars
        page.nodes[node.parent].linked += node.linked
        page.nodes[node.parent].headings += node.headings


def _node(parent: _Node, parent_at: int, tag: str, attributes: str) -> _Node:
    names: list[str] = []
    role, hidden = "", False
    for key, *values in _ATTRIBUTE.findall(attributes) if attributes else ():
        key, value = key.lower(), "".join(values)
        if key == "role":
            role = value.lower()
        elif key == "hidden" or key == "aria-hidden":
            hidden |= key == "hidden" or value.lower() == "true"
        else:
            names += _words(value)
    main = tag in ("article", "main") or role in ("article", "main") or not MAIN_NAMES.isdisjoint(names)
    # A header inside an article holds its title; one outside is the site's.
    header = tag == "header" and not parent.main
    named = tag not in ("html", "body", "article", "main") and not DROPPED_NAMES.isdisjoint(names)
    # Inside an article, "share-price" is no share button: other words than plain ones cast doubt on the name.
    doubtful = named and parent.main and not (DROPPED_NAMES | PLAIN_NAMES).issuperset(names)
    dropped = parent.dropped or hidden or header or tag in DROPPED or role in DROPPED_ROLES or (named and not doubtful)
    # Digits are gone from the names, so numbered classes of one template give one path.
    label = ".".join([tag, *dict.fromkeys(names)])
    path = ">".join([*parent.path.split(">")[1 - PATH_LEVELS:], label]) if parent.path else label
    return _Node(tag, path, parent_at, dropped, main or parent.main, doubtful)


def best_container(page: Page) -> int:
    """The container with the most text outside links, where marked ones count more.

    If that one is not marked, the search goes on inside it for as long as a single container
    holds nearly all of its text and every heading, and the rest stands in boxes of its own.
    """
    def score(i: int) -> tuple[float, int]:
        node = page.nodes[i]
        return (node.chars - node.linked) * (2 if node.main else 1), i

    containers = [i for i, n in enumerate(page.nodes) if n.tag in SCOPES or not i]
    best = max(containers, key=score)
    for i in containers:  # parents come before their children
        node, outer = page.nodes[i], page.nodes[best]
        if i > best and not outer.main and node.headings == outer.headings and score(i)[0] >= NEARLY_ALL * score(best)[0]:
            above, loose = i, 0
            while above > best:
                above = page.nodes[above].parent
                loose += page.nodes[above].loose if above >= best else 0
            best = i if above == best and not loose else best
    return best


def _with_loose_text(page: Page, at: int) -> int:
    """The container at ``at``, or the outermost one around it that also has text outside any box."""
    best = at
    while at > 0 and not page.nodes[at].main:
        at = page.nodes[at].parent
        best = at if page.nodes[at].loose else best
    return best


def main_text(source: str, path: str | None = None) -> str:
    """Blocks of the containers at ``path``, joined by blank lines.

    The page's own best container serves where no path is given, or where the containers at it
    hold next to nothing beside it.
    """
    page = parse_page(source)
    own = best_container(page)
    chosen = {_with_loose_text(page, i) for i, n in enumerate(page.nodes) if n.path == path}
    if not chosen or sum(page.nodes[i].chars for i in chosen) < LEAST_SHARE * page.nodes[own].chars:
        chosen = {own}
    inside = [i in chosen for i in range(len(page.nodes))]
    for i, node in enumerate(page.nodes):
        inside[i] |= node.parent >= 0 and inside[node.parent]
    return "\n\n".join(text for node, text in page.blocks if inside[node])


def host(url: Column | str) -> Column:
    """Host of a URL in lower case, without port; empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """The main text of every page: ``page_id, url, text, n_chars``, one row per input row.

    Every page scores its containers and votes for the path (tags and classes, digits left out)
    of the best one. The path with the most votes on a host is then applied to all of its pages;
    pages without that path use their own best container. Menus, headers, footers, side bars,
    notices, adverts, forms, scripts and reader comments are left out wherever they stand.

    A NULL page is an empty one, and a page without text gives an empty string. Pages without a
    URL vote together. Other columns are ignored, and an empty table gives an empty result.
    """
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), host(url_col).alias("host"),
                        F.coalesce(html_col, F.lit("")).alias("html"))

    @F.pandas_udf("string")
    def vote(sources: pd.Series) -> pd.Series:
        def path(source: str) -> str | None:
            page = parse_page(source)
            return page.nodes[best_container(page)].path if page.blocks else None

        return pd.Series([path(s) for s in sources], dtype=object)

    votes = rows.select("host", vote("html").alias("path")).where("path IS NOT NULL").groupBy("host", "path").agg(
        F.count("*").alias("n"))
    paths = stored(votes.groupBy("host").agg(F.max(F.struct("n", "path"))["path"].alias("path")), "host-paths")

    @F.pandas_udf("string")
    def extract(sources: pd.Series, agreed: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, p) for h, p in zip(sources, agreed)], dtype=object)

    return rows.join(broadcast_if_small(paths), "host", "left").select(
        "page_id", "url", extract("html", "path").alias("text")).withColumn("n_chars", F.length("text").cast("long"))
