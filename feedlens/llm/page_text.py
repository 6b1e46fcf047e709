"""The main text of web pages, found by the ratios of text and punctuation per tag path.

Blocks of a page that have the same path of tags from the root are one kind of content: all
paragraphs of an article, all entries of a menu. For each path the text length and the number
of punctuation marks per block are taken, smoothed with those of the paths in the same
container, and fused into one score. The scores choose where the main text is: the article or
main elements with a path that reaches a share of the best score. All they hold is kept, also
lists, tables and quotes, whose blocks are short, and so is what stands beside an article in the main
element around it. On a page without such elements the container of the best path takes their
place, with a title before it, and paths elsewhere are kept by their score. Elements that
never hold main text are left out, by their tag, role or name. Names count on containers only, not
on headings and paragraphs, and not on a container with an article inside.

A path is a number, given when its elements first occur, so the time for a page grows with
its length however deep and broken its tags are.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.batches import bound_batches
from feedlens.sources.tables import read_table

# How much a path's score takes from its container, and the share of the best that is kept.
SMOOTHING = 0.8
THRESHOLD = 0.25
MOST_LINKS = 0.9

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# A new block ends an open paragraph; these elements also end an open one of their own kind.
SIBLINGS = frozenset("p li dt dd tr td th option".split())
BOILERPLATE_TAGS = frozenset(
    "head nav footer aside form button select dialog menu noscript template iframe object svg".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer masthead menu modal nav navbar navigation newsletter notice notices popup promo promoted "
    "related reply replies respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
BOILERPLATE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu".split())

# Names on these elements say what a text is about, not what it is for.
TEXT_TAGS = frozenset("h1 h2 h3 h4 h5 h6 p li dt dd td th tr blockquote figcaption caption pre".split())
# Readers' comments are often articles too, so these names hold whatever is inside.
COMMENT_NAMES = frozenset("comment comments disqus replies reply respond".split())
# A name that begins so tells what is beside or missing: "has-sidebar".
BESIDE = frozenset("has have with without no not is".split())

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|textarea|title)\b(?:[^<>"']|"[^"]*"|'[^']*')*+>.*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<end>/?)(?P<tag>[a-z][^\s/<>]*)(?P<rest>(?:[^<>"']|"[^"]*"|'[^']*')*+)>
      | <[!?/][^<>]*>""", re.IGNORECASE | re.DOTALL | re.VERBOSE)
NAMES = re.compile(r"""\b(?:class|id)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.IGNORECASE)
ROLE = re.compile(r"""\brole\s*=\s*["']?(\w+)""", re.IGNORECASE)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none""", re.IGNORECASE)
PUNCTUATION = re.compile(r"[.,;:!?…。、，！？؟،]")


class Named:
    """A container whose name says that it never holds main text. An article inside disproves that,
    except for comments."""

    def __init__(self, around: Named | None, comments: bool):
        self.around, self.comments, self.disproved = around, comments, False


def left_out(named: Named | None) -> bool:
    """Whether any of these containers is what its name says. An article disproves all around it, so
    from the first disproved one outwards all are."""
    return named is not None and not named.disproved


class Element(NamedTuple):
    tag: str
    path: int
    article: int  # the path of the innermost article or main element, or 0
    links: int
    boilerplate: bool
    named: Named | None


class Block(NamedTuple):
    path: int
    article: int
    text: str
    linked: int


class Page:
    """The blocks of text of a page that may be main text, in order, and the tree of their paths."""

    def __init__(self, page: str):
        self.parents, self.tags = [0], [""]
        self.numbers: dict[tuple[int, str], int] = {}
        self.stack = [Element("", 0, 0, 0, False, None)]
        self.open: Counter = Counter()
        found: list[tuple[Block, Named | None]] = []
        parts: list[str] = []
        linked = 0
        at = 0
        for token in [*TOKEN.finditer(page), None]:
            if text := page[at:token.start() if token else None]:
                parts.append(text)
                linked += len(text) if self.stack[-1].links else 0
            tag = (token["tag"] or "").lower() if token else "end"
            if tag and tag not in INLINE and tag != "br":
                now = self.stack[-1]
                if not now.boilerplate and (text := " ".join(html.unescape("".join(parts)).split())):
                    found.append((Block(now.path, now.article, text, min(linked, len(text))), now.named))
                parts, linked = [], 0
            if token:
                at = token.end()
                if tag == "br":
                    parts.append(" ")
                elif tag:
                    self.step(tag, bool(token["end"]), token["rest"])
        self.blocks = [block for block, named in found if not left_out(named)]

    def step(self, tag: str, ends: bool, rest: str) -> None:
        """Open or close an element. Tags left open end with the element around them."""
        if ends:
            self.pop(tag)
        elif tag not in EMPTY:
            if tag not in INLINE:
                self.pop("p", ("article", "section", "div", "td", "table", "body"))
            if tag in SIBLINGS:
                self.pop(tag, ("ul", "ol", "dl", "table", "select", "div", "article", "body"))
            if not rest.endswith("/") or tag not in ("svg", "path"):
                self.stack.append(self.element(tag, rest))
                self.open[tag] += 1

    def pop(self, tag: str, limits: tuple[str, ...] = ()) -> None:
        if not self.open[tag]:
            return
        for n in range(len(self.stack) - 1, 0, -1):
            if self.stack[n].tag == tag:
                self.open.subtract(x.tag for x in self.stack[n:])
                del self.stack[n:]
                return
            if self.stack[n].tag in limits:
                return

    def element(self, tag: str, rest: str) -> Element:
        around = self.stack[-1]
        names = " ".join(a or b or c for a, b, c in NAMES.findall(rest)) if rest else ""
        role = ROLE.search(rest)
        out = (around.boilerplate or tag in BOILERPLATE_TAGS or tag == "header" and not around.article
               or bool(role and role[1].lower() in BOILERPLATE_ROLES) or bool(rest and HIDDEN.search(rest)))
        path = around.path
        if tag not in INLINE:
            label = f"{tag}.{names}" if names else tag
            path = self.numbers.setdefault((path, label), len(self.parents))
            if path == len(self.parents):
                self.parents.append(around.path)
                self.tags.append(tag)
        named, article, said = around.named, around.article, boilerplate_names(names)
        if tag in ("article", "main"):
            while not around.article and named and not named.disproved and not named.comments:
                named.disproved, named = True, named.around
            named, article, said = around.named, path, said & COMMENT_NAMES
        if said and tag not in TEXT_TAGS and tag not in ("html", "body"):
            named = Named(named, bool(said & COMMENT_NAMES))
        return Element(tag, path, article, around.links + (tag == "a"), out, named)

    def inside(self, tops: set[int]) -> list[bool]:
        """For every path whether it is one of ``tops`` or leads through one."""
        found = [0 in tops]
        for path in range(1, len(self.parents)):
            found.append(path in tops or found[self.parents[path]])
        return found


def boilerplate_names(names: str) -> set[str]:
    """The words in an element's names that say it never holds main text."""
    found: set[str] = set()
    for name in names.split():
        words = re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1-\2", name).lower())
        if words[0] not in BESIDE:
            found |= BOILERPLATE_NAMES.intersection(words)
    return found


def main_text(page: str) -> str:
    """The main text of one page, its blocks joined by line breaks; empty if there is none."""
    tree = Page(page)
    paths, containers = defaultdict(list), defaultdict(list)
    for block in tree.blocks:
        paths[block.path].append(block)
        containers[tree.parents[block.path]].append(block)

    def ratio(of: list[Block]) -> float:
        length = sum(len(x.text) for x in of) / len(of)
        marks = sum(len(PUNCTUATION.findall(x.text)) for x in of) / len(of)
        return length * (1 + marks) ** 0.5

    around = {path: ratio(of) for path, of in containers.items()}
    scores = {}
    for path, of in paths.items():
        links = sum(x.linked for x in of) / sum(len(x.text) for x in of)
        scores[path] = 0.0 if links > MOST_LINKS else (1 - SMOOTHING) * ratio(of) + SMOOTHING * around[tree.parents[path]]
    articles = {path: of[0].article for path, of in paths.items() if of[0].article}
    best = max(articles or scores, key=scores.get, default=0)
    kept = {path for path in articles or scores if scores[path] > 0 and scores[path] >= THRESHOLD * scores[best]}
    if articles:
        chosen = {articles[path] for path in kept}
        beside = set(chosen)
        for path in chosen:  # and the main elements around them
            while (path := tree.parents[path]) and path not in beside:
                beside.add(path)
        kept = {path for path, article in articles.items() if article in beside}
    elif best:
        text = tree.parents[best]
        if any(tree.tags[x] not in ("html", "body", "") for x in up(tree, text)):
            inside, above = tree.inside({text}), set(up(tree, text))
            kept |= {path for path in scores if scores[path] > 0
                     and (inside[path] or tree.tags[path] == "h1" and tree.parents[path] in above)}
    return "\n".join(x.text for x in tree.blocks if x.path in kept)


def up(tree: Page, path: int) -> list[int]:
    """A path and all that lead to it."""
    found = [path]
    while path:
        path = tree.parents[path]
        found.append(path)
    return found


def extracted(page: Column) -> Column:
    """The main text of a column of HTML; a null page has an empty text."""
    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return extract(F.coalesce(page.cast("string"), F.lit("")))


def extract_pages(pages: DataFrame, page: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with the main text as column ``into``, in place of any of that name."""
    bound_batches(pages.sparkSession)
    return pages.withColumn(into, extracted(F.col(page)))


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every crawled page and its length in code points."""
    pages = extract_pages(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
