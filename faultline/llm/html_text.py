"""Main text of web pages by tag-path ratios.

Text pieces of a page that share a path of tags from the root tend to be of
one kind. For each path the mean text length and punctuation are taken, with
linked text counting against it, then smoothed along the page and fused into
one score. Paths above a threshold mark where the article is; its text is
what lies in the smallest element around them, from its title on.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements whose content is never part of an article.
_DROPPED = frozenset("head script style noscript template nav aside footer form button select textarea iframe svg "
                     "dialog menu object canvas audio video".split())
#: Names (class, id or role) that mark such elements, alone or with each other and words of ``_PLACES``.
_DROPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent gdpr notice alert popup "
    "modal overlay sidebar side menu nav navbar navigation breadcrumb breadcrumbs header masthead footer comment comments "
    "disqus replies reply respond share sharing social related recommended newsletter subscribe signup login search "
    "pagination pager widget toolbar contentinfo complementary".split())
#: Those that stay out however long they are; the others may name a wrapper around the article.
_NEVER_ARTICLE = frozenset("ad ads advert adverts advertisement sponsor sponsored promo comment comments disqus replies reply "
                           "respond cookie cookies consent gdpr newsletter pagination pager breadcrumb breadcrumbs".split())
_PLACES = frozenset("site main top bottom left right primary secondary global bar area list block box container wrapper wrap "
                    "links posts".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rt s samp "
                    "small span strike strong sub sup time tt u var wbr".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Start tags that end an open element of the second kind.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
         "th": {"td", "th"}, "option": {"option"}}
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|iframe|svg|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S | re.I)
_ATTRIBUTES = re.compile(r"([^\s=\"'/]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?")
#: The slash of ``<i/>``, which isn't the end of a bare value as in ``<a href=/>``.
_CLOSED = re.compile(r"(?:^|[\s\"'])/$")
_PARTS = re.compile(r"[a-z]+")
_MARKS = re.compile(r"[.,;:!?。，、؟،]")


def surrounding_names(attributes: str) -> set[str]:
    """Words of the names that mark an element as no part of the article.

    All words of a name must do so: ``main-menu`` is a menu, but ``has-sidebar`` and ``related-work`` say nothing.
    """
    found = set()
    values = [value.strip("\"'") for key, value in _ATTRIBUTES.findall(attributes) if key.lower() in ("class", "id", "role")]
    for name in " ".join(values).lower().split():
        words = set(_PARTS.findall(name))
        if words and words <= _DROPPED_NAMES | _PLACES or name in ("comment-section", "comments-section"):
            found |= words & _DROPPED_NAMES
    return found


class Element:
    """An element with what later steps ask of those around it, so that nothing walks up deep pages."""

    __slots__ = ("block", "depth", "dropped", "heading", "in_article", "item", "linked", "names", "number", "parent", "path", "tag")

    def __init__(self, tag: str, parent: Element | None, attributes: str, number: int, paths: dict[tuple[int, str], int]):
        self.tag, self.parent, self.number = tag, parent, number
        self.depth = parent.depth + 1 if parent else 0
        inline = tag in _INLINE and parent
        self.path = parent.path if inline else paths.setdefault((parent.path if parent else -1, tag), len(paths))
        self.block = parent.block if inline else self
        self.linked = tag == "a" or bool(parent and parent.linked)
        self.in_article = tag == "article" or bool(parent and parent.in_article)
        self.heading = self if tag in _HEADINGS else parent and parent.heading
        self.item = self if tag == "li" else parent and parent.item
        self.dropped = bool(parent and parent.dropped) or tag in _DROPPED or tag == "header" and not self.in_article
        # Names of headings are places to jump to, often made from their text.
        named = attributes and tag not in _HEADINGS and tag not in ("html", "body", "article", "main")
        self.names = surrounding_names(attributes) if named else None


def text_pieces(page: str) -> tuple[list[tuple[Element, str, bool]], list[Element]]:
    """The texts of a page outside dropped elements, each with its element and whether a new block begins before it.

    Also returns all elements, outer ones first.
    """
    paths: dict[tuple[int, str], int] = {}
    top = Element("", None, "", 0, paths)
    elements, open_tags = [top], Counter()
    pieces, at, block = [], 0, True
    for token in _TOKEN.finditer(page):
        if token.start() > at and not top.dropped:
            pieces.append((top, html.unescape(page[at:token.start()]), block))
            block = False
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag not in _INLINE:
            block = True
        if token[2]:
            if open_tags[tag]:
                while top.tag != tag:
                    open_tags[top.tag] -= 1
                    top = top.parent
                open_tags[tag] -= 1
                top = top.parent
        elif tag not in _VOID and not _CLOSED.search(token[4] or ""):
            if tag not in _INLINE and top.block.tag in _ENDS.get(tag, {"p"}):
                ended = top.block
                while top is not ended.parent:
                    open_tags[top.tag] -= 1
                    top = top.parent
            top = Element(tag, top, token[4], len(elements), paths)
            elements.append(top)
            open_tags[tag] += 1
    if at < len(page) and not top.dropped:
        pieces.append((top, html.unescape(page[at:]), block))
    return pieces, elements


def sums_within(elements: list[Element], values: dict[Element, int]) -> list[int]:
    """For each element, the sum of the values of all elements in it, its own included."""
    sums = [values.get(e, 0) for e in elements]
    for element in reversed(elements[1:]):
        sums[element.parent.number] += sums[element.number]
    return sums


def within_any(elements: list[Element], chosen: Callable[[Element], bool]) -> list[bool]:
    """For each element, whether it or one around it is chosen."""
    found = []
    for element in elements:
        found.append(bool(element.parent and found[element.parent.number]) or chosen(element))
    return found


def without_surroundings(pieces: list[tuple[Element, str, bool]], elements: list[Element]) -> list[tuple[Element, str, bool]]:
    """The pieces outside elements whose names mark them, unless such an element holds most of the text."""
    never = within_any(elements, lambda e: bool(e.names) and not _NEVER_ARTICLE.isdisjoint(e.names))
    sizes: dict[Element, int] = defaultdict(int)
    for element, text, _ in pieces:
        if not element.linked and not never[element.number]:
            sizes[element] += len(text.strip())
    held = sums_within(elements, sizes)
    out = within_any(elements, lambda e: bool(e.names) and (never[e.number] or 2 * held[e.number] <= held[0]))
    kept, begins = [], False
    for element, text, block in pieces:
        begins |= block
        if not out[element.number]:
            kept.append((element, text, begins))
            begins = False
    return kept


def path_scores(pieces: list[tuple[Element, str, bool]]) -> list[float]:
    """For each piece, the smoothed score of its tag path."""
    sums = defaultdict(lambda: [0, 0.0, 0])
    for element, text, _ in pieces:
        if length := len(text.strip()):
            own = sums[element.path]
            own[0] += 1
            own[1] += length * (0.1 if element.linked else 1.0)
            own[2] += 0 if element.linked else len(_MARKS.findall(text))
    fused = {path: length / n * (1 + marks / n) for path, (n, length, marks) in sums.items()}
    raw = [fused.get(e.path, 0.0) if text.strip() else 0.0 for e, text, _ in pieces]
    return [(before + 2 * own + after) / 4 if own else 0.0
            for before, own, after in zip([0.0, *raw], raw, [*raw[1:], 0.0], strict=False)]


def title_before(pieces: list[tuple[Element, str, bool]], within: list[int]) -> int:
    """Where the article begins whose body is the pieces ``within``.

    That is at the last of the highest headings before the body, if it outranks those in the body.
    """
    heads = [element.heading if text.strip() else None for element, text, _ in pieces[:within[-1] + 1]]
    highest = min((h.tag for h in heads[within[0]:] if h), default="h7")
    before = [h for h in heads[:within[0]] if h and h.tag < highest]
    if not before:
        return within[0]
    top = min(h.tag for h in before)
    return heads.index([h for h in before if h.tag == top][-1])


def link_items(pieces: list[tuple[Element, str, bool]]) -> set[Element]:
    """The list items among the pieces that hold nothing but links."""
    linked: dict[Element, bool] = {}
    for element, text, _ in pieces:
        if element.item and text.strip():
            linked[element.item] = linked.get(element.item, True) and element.linked
    return {item for item, only in linked.items() if only}


def main_text(page: str | None) -> str:
    """The article of a page as plain text, blocks joined by one space."""
    pieces, elements = text_pieces(page or "")
    pieces = without_surroundings(pieces, elements)
    scores = path_scores(pieces)
    if not any(scores):
        return ""
    least = 0.2 * max(scores)
    marked = [k for k, score in enumerate(scores) if score >= least]
    items = link_items(pieces)
    links = within_any(elements, items.__contains__)
    marked = [k for k in marked if not links[pieces[k][0].number]] or marked
    holds = sums_within(elements, Counter(pieces[k][0] for k in marked))
    # The smallest element with all marked text, but never less than a whole article element.
    best = max((e for e in elements if holds[e.number] == len(marked) and e.tag not in _INLINE and e.tag != "p"),
               key=lambda e: e.depth)
    outer = best
    while outer.parent:
        outer = outer.parent
        if outer.tag in ("article", "main"):
            best = outer
    inner = within_any(elements, lambda e: e is best)
    within = [k for k, (element, _, _) in enumerate(pieces) if inner[element.number]]
    start = title_before(pieces, within)
    # Lists of links ahead of the article are menus, if no article element says otherwise.
    text = [f" {piece}" if block else piece for k, (element, piece, block) in enumerate(pieces[start:within[-1] + 1], start)
            if k >= marked[0] or best.tag in ("article", "main") and k >= within[0] or not links[element.number]]
    return " ".join("".join(text).split())


def article_text(page: Column) -> Column:
    """The main text of each whole page: no menus, headers, footers, sidebars, notices, adverts, forms or comments.

    Character references are decoded and white space becomes single spaces.
    Null and empty pages, and pages without an article, give an empty text.
    """

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([main_text(p.as_py()) for p in batch], pa.string())

    return extract(page)
