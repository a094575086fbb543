"""Main text of web pages, found by agreement between the pages of a host.

Pages of one site share a template. Every container of a page is scored by how much running text it
holds; its path of tags and classes, with numbers made alike, gets the score as votes. The path with
most votes on a host says where that site keeps its articles, and the pages are read again there. A page that
keeps most of its text elsewhere has another template and is read at its own best path.
"""

from __future__ import annotations

import html
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
import regex
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatwatch.sources.workspace import stored

# Elements whose content is never part of an article.
DROPPED = frozenset(
    "head title script style noscript template nav footer aside form button select option textarea input label"
    " iframe object embed svg math canvas audio video dialog menu".split()
)
# Elements whose content a browser doesn't parse as markup.
RAW = "script|style|textarea|title|noscript|iframe|template"
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong"
    " sub sup time tt u var wbr".split()
)
CONTAINERS = frozenset("html body main article section div td content".split())
# Words in a class or id that mark page furniture.
FURNITURE = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus"
    " footer header masthead menu modal nav navbar navigation newsletter notice popup promo promoted related reply"
    " replies respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
LAYOUT = frozenset("with without has no wrapper layout page".split())
# An open element of these ends where the next of the same group begins.
CLOSED_BY = {
    "head": frozenset(["body"]),
    "p": frozenset(
        "p div article section main aside header footer nav form ul ol dl table pre blockquote h1 h2 h3 h4 h5 h6 hr"
        " figure address fieldset details".split()
    ),
    "li": frozenset(["li"]),
    "dt": frozenset(["dt", "dd"]),
    "dd": frozenset(["dt", "dd"]),
    "tr": frozenset(["tr", "tbody", "tfoot"]),
    "td": frozenset(["td", "th", "tr", "tbody", "tfoot"]),
    "th": frozenset(["td", "th", "tr", "tbody", "tfoot"]),
    "option": frozenset(["option", "optgroup"]),
}
MARKUP = regex.compile(
    r"<!--(?:.*?-->|.*)|<(" + RAW + r")\b[^>]*+>(?:.*?</\1\s*+>|.*)|<[!?][^>]*+>?"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+>|[^>]*+>?)""",
    regex.S | regex.I,
)
NAMES = regex.compile(r"""\b(?:class|id)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", regex.I)
WORD = regex.compile(r"[A-Z]?[a-z]+|[A-Z]+")
NUMBER = regex.compile(r"\d+")
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# An inner container takes the place of the outer one if it has this share of its text.
NEARLY_ALL = 0.9
# Below this share of the page's own best part, the host's path isn't where the page has its article.
ENOUGH = 0.5
LONGEST_PATH = 400


@dataclass
class Element:
    tag: str
    path: str
    dropped: bool
    parts: list = field(default_factory=list)
    in_link: bool = False
    in_article: bool = False
    letters: int = 0
    linked: int = 0

    @property
    def running(self) -> int:
        """Letters outside links."""
        return self.letters - self.linked


def _is_furniture(name: str, whole: bool) -> bool:
    """Whether a class or id begins or ends with a furniture word; layouts that merely have one don't count."""
    words = [w.lower() for w in WORD.findall(name)]
    if whole or not words or LAYOUT & {*words}:
        return name.lower() in FURNITURE
    return words[0] in FURNITURE or words[-1] in FURNITURE


def _opened(tag: str, attributes: str, parent: Element) -> Element:
    names = [n for found in NAMES.findall(attributes) for value in found for n in value.split()] if "=" in attributes else []
    furniture = tag not in ("html", "body", "main") and any(_is_furniture(n, tag == "article") for n in names)
    path = parent.path
    if tag in CONTAINERS:
        if len(path) > LONGEST_PATH:
            path = xxhash.xxh64_hexdigest(path)
        path += "/" + ".".join([tag, *sorted({NUMBER.sub("0", n) for n in names})])
    dropped = parent.dropped or tag in DROPPED or furniture or (tag == "header" and not parent.in_article)
    return Element(tag, path, dropped, in_link=parent.in_link or tag == "a", in_article=parent.in_article or tag in ("article", "main"))


def parse(page: str | None) -> list[Element]:
    """All containers of a page in order, the page itself first, each with its text and element parts.

    Elements that nobody closes end with their parent; an end tag without a beginning means nothing.
    Deeply nested pages take no more time or memory than others: long paths are cut short by a hash.
    """
    root = Element("", "", False)
    open_, containers, at, page = [root], [root], 0, page or ""
    tags: Counter[str] = Counter()

    def add(text: str):
        here = open_[-1]
        if text and not here.dropped:
            here.parts.append(html.unescape(text))
            here.letters += len(text) - text.count(" ")
            if here.in_link:
                here.linked += len(text)

    def close(depth: int):
        while len(open_) > depth:
            done = open_.pop()
            tags[done.tag] -= 1
            open_[-1].letters += done.letters
            open_[-1].linked += done.linked

    for found in MARKUP.finditer(page):
        add(page[at : found.start()])
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag:
            continue
        if found[2]:
            if tags[tag]:
                close(next(i for i in range(len(open_) - 1, 0, -1) if open_[i].tag == tag))
            if tag not in INLINE:
                open_[-1].parts.append(None)
            continue
        if tag not in INLINE:
            for i in range(len(open_) - 1, 0, -1):
                if tag in CLOSED_BY.get(open_[i].tag, ()):
                    close(i)
                    break
                if open_[i].tag in CONTAINERS or open_[i].tag in ("table", "ul", "ol", "dl"):
                    break
            open_[-1].parts.append(None)
        if tag in VOID:
            continue
        element = _opened(tag, found[4], open_[-1])
        open_[-1].parts.append(element)
        if tag in CONTAINERS and not element.dropped:
            containers.append(element)
        if not found[4].rstrip(">").endswith("/") or tag in CONTAINERS:
            open_.append(element)
            tags[tag] += 1
    add(page[at:])
    close(1)
    return containers


def text_of(element: Element) -> str:
    """The element's text without furniture: blocks in order, joined by one space, no double spaces."""
    out, todo = [], [element]
    while todo:
        part = todo.pop()
        if part is None:
            out.append(" ")
        elif isinstance(part, str):
            out.append(part)
        elif not part.dropped:
            todo.extend(reversed(part.parts))
    return " ".join("".join(out).split())


def scores(containers: list[Element]) -> dict[str, float]:
    """Votes of one page: the letters outside links that the containers at each path hold.

    What lies in an inner container counts for that one, unless the page itself names the outer one
    as its article or main part: that counts double, with all it holds. A page that names none votes for
    one container with all it holds.
    """
    if not any(c.letters and c.tag in ("article", "main") for c in containers):
        whole = narrowest(containers[0])
        return {whole.path: float(whole.running)} if whole.running > 0 else {}
    out: dict[str, float] = {}
    for c in containers:
        own = 2 * c.running if c.tag in ("article", "main") else c.running - sum(e.running for e in _inner(c))
        out[c.path] = out.get(c.path, 0.0) + max(own, 0)
    return {path: score for path, score in out.items() if score > 0}


def narrowest(page: Element) -> Element:
    """The innermost container with nearly all running text and no heading left outside.

    Chapters beside each other, or beside a title and an introduction, thus stay together in their parent.
    """
    while inner := _inner(page):
        most = max(inner, key=lambda e: e.running)
        if most.running < NEARLY_ALL * page.running or _has_heading(page, most):
            break
        page = most
    return page


def _has_heading(element: Element, but: Element) -> bool:
    """Whether an element has a heading with text outside one of its containers."""
    todo = [element]
    while todo:
        e = todo.pop()
        if e.tag in HEADINGS and e.letters:
            return True
        todo.extend(p for p in e.parts if isinstance(p, Element) and p is not but and not p.dropped)
    return False


def _inner(element: Element) -> list[Element]:
    """The nearest containers below an element."""
    out, todo = [], [p for p in element.parts if isinstance(p, Element)]
    while todo:
        e = todo.pop()
        if e.tag in CONTAINERS:
            out.append(e)
        else:
            todo.extend(p for p in e.parts if isinstance(p, Element))
    return out


def extract(page: str | None, path: str | None) -> str:
    """The text at a path, all its places in page order; where it has little of the page, at the page's own best."""
    containers = parse(page)
    chosen = [c for c in containers if c.path == path]
    own = scores(containers)
    best = [c for c in containers if c.path == max(own, key=own.get, default=None)]
    if sum(c.letters for c in chosen) <= ENOUGH * sum(c.running for c in best):
        chosen = best
    return " ".join(t for c in chosen if (t := text_of(c)))


def host(url: Column) -> Column:
    """Host name in lower case, without port; empty if the address has none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def host_paths(pages: DataFrame) -> DataFrame:
    """Per host the path with most votes: host, path. Votes are summed before they move."""

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            votes: dict[tuple[str, str], float] = {}
            for site, page in zip(batch["host"], batch["html"]):
                for path, score in scores(parse(page)).items():
                    votes[site, path] = votes.get((site, path), 0.0) + score
            yield pd.DataFrame([(*key, score) for key, score in votes.items()], columns=["host", "path", "votes"])

    votes = pages.select(host(F.col("url")).alias("host"), "html").mapInPandas(vote, "host string, path string, votes double")
    summed = votes.groupBy("host", "path").agg(F.sum("votes").alias("votes"))
    return summed.groupBy("host").agg(F.max_by("path", F.struct("votes", "path")).alias("path"))


def main_text(pages: DataFrame) -> DataFrame:
    """For every row: page_id, url, text.

    A null or empty page gives an empty text. Pages without a host vote together. Rows that repeat
    are read each on its own. An empty table gives an empty result.
    """
    paths = stored(host_paths(pages).withColumnRenamed("host", "site"), "host-paths")
    read = F.pandas_udf(lambda pages, paths: pd.Series(map(extract, pages, paths), dtype=object), "string")
    rows = pages.select("page_id", "url", "html").join(paths, host(F.col("url")) == F.col("site"), "left")
    return rows.select("page_id", "url", read("html", "path").alias("text"))
