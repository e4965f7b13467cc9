"""Main text of web pages by tree scoring.

A page is read into a light tree of its block elements. Every paragraph earns
points for its length and commas and passes them up to its ancestors, less with
each level; text inside links lowers a container's score. The article is the
``article`` or ``main`` element around the best container or, without one, the
lowest ancestor that holds all prose of the page. All its text stays except
page furniture and groups of links.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that start and end a block of text; all others run on inside one.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol option p pre section
    select summary table tbody td tfoot th thead tr ul""".split())
#: Ancestors that a paragraph passes points to.
LEVELS = 5
#: Blocks that are prose however short they are; others are from LONG characters on.
PROSE = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
LONG = 100
#: Parts of running text, which stay or go with their container even if they are all link.
PARTS = PROSE | frozenset("dd dt figcaption li td th tr".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that are never part of an article's text.
DROPPED = frozenset("aside button dialog fieldset footer form head header menu nav select".split())
#: Whole names in class, id and role of reader comments and advertising, which can be longer than the article.
FOREIGN = frozenset("""ad ads ad-banner ad-container ad-slot ad-wrapper adsbygoogle advert adverts advertisement
    advertisements advertising comment comment-body comment-form comment-list comment-section commentlist comments
    comments-area comments-list comments-section disqus disqus_thread post-comments replies reply respond sponsor
    sponsored user-comments""".split())
#: Whole names that mark page furniture only while less than half of the page's text lies under them.
FURNITURE = frozenset("""alert banner breadcrumb breadcrumbs consent contentinfo cookie cookies cookie-banner
    cookie-consent cookie-notice footer header login main-menu main-nav main-navigation masthead menu modal nav navbar
    navigation newsletter newsletter-signup notice notification page-footer page-header pagination popup post-navigation
    promo promoted related related-articles related-posts share share-buttons sharing sidebar signup site-footer
    site-header site-nav site-navigation social social-links social-share subscribe toolbar widget widget-area
    """.split())
#: Names of furniture that can also be what a part of an article is about; there they count only for groups of links.
TOPICS = frozenset("related social".split())
#: A new element of the first kind ends an open one of the second kind.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}}

#: Attributes of a tag; a quoted value may hold any character.
ATTRIBUTES = r"""(?:[^<>"'=]|=\s*+"[^"]*+"|=\s*+'[^']*+'|["'=])*+"""
#: Comments, elements whose content is no text, declarations, and tags.
MARKUP = re.compile(rf"""<!--.*?(?:-->|\Z)
    |<svg(?=[\s/]){ATTRIBUTES}(?<=/)>
    |<(script|style|noscript|template|iframe|object|svg|textarea|title)(?=[\s/>]){ATTRIBUTES}>.*?(?:</\1\s*+>|\Z)
    |<[!?][^>]*+(?:>|\Z)
    |<(/?)([a-zA-Z][^\s/>]*+)({ATTRIBUTES})(?:>|\Z)""", re.S | re.I | re.X)
NAMES = re.compile(r"""([^\s=/"'<>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
#: A link to another site, as in a list of sources.
SOURCE = re.compile(r"""\bhref\s*=\s*["']?\s*https?:""", re.I)
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


class Element:
    """A block element: where it hangs, whether its text is left out, and what it and its descendants hold."""

    __slots__ = ("tag", "parent", "dropped", "inside", "names", "topics", "points", "chars", "linked",
                 "prose")

    def __init__(self, tag: str, parent: Element | None, dropped: bool, names: frozenset[str] = frozenset()):
        self.tag, self.parent, self.dropped = tag, parent, dropped
        self.inside = tag in ("article", "main") or parent is not None and parent.inside
        self.names = names | parent.names if parent is not None else names
        self.topics = self.names & TOPICS if parent is not None and parent.inside else frozenset()
        self.names -= self.topics
        if tag == "h1":
            # A headline often lies in a header.
            self.names -= {"header", "page-header"}
        self.points, self.chars, self.linked, self.prose = 0.0, 0, 0, 0

    def score(self) -> float:
        return self.points * (1 - self.linked / self.chars) if self.chars else 0.0

    def is_links(self) -> bool:
        return self.linked * 2 > self.chars


def _marks(tag: str, attributes: str, inside: bool) -> tuple[bool, frozenset[str]]:
    """Whether an element is left out in any case, and its names that speak for leaving it out."""
    # The header of an article holds its headline.
    if tag in DROPPED and not (tag == "header" and inside):
        return True, frozenset()
    if not attributes or tag in ("html", "body", "main", "article"):
        return False, frozenset()
    names: set[str] = set()
    for name, *values in NAMES.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name == "hidden" or name == "aria-hidden" and value.lower() == "true":
            return True, frozenset()
        if name == "style":
            if HIDDEN.search(value):
                return True, frozenset()
        elif name in ("class", "id", "role"):
            names.update(value.lower().split())
    return False, (FOREIGN | FURNITURE) & names if names else frozenset()


def _text_blocks(html: str) -> tuple[list[Element], list[tuple[Element, str, int]]]:
    """All elements, parents first, and every block of text in page order: its element, text and linked characters."""
    here = Element("html", None, False)
    elements = [here]
    parts: list[str] = []
    blocks: list[tuple[Element, str, int]] = []
    linked = links = 0
    #: How many elements of each tag are open.
    opened: Counter[str] = Counter()

    def leave(up: Element) -> None:
        """Close elements up to ``up`` and go on in its parent."""
        nonlocal here
        while here is not up.parent:
            opened[here.tag] -= 1
            here = here.parent

    def close_block() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        parts.clear()
        if text and not here.dropped:
            blocks.append((here, text, min(linked, len(text))))
        linked = 0

    def add(raw: str) -> None:
        nonlocal linked
        if raw:
            text = unescape(raw) if "&" in raw else raw
            parts.append(text)
            if links:
                linked += len(text)

    end = 0
    for found in MARKUP.finditer(html):
        add(html[end:found.start()])
        end = found.end()
        tag = found[3]
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "a":
            links = 0 if found[2] or here.inside and SOURCE.search(found[4]) else 1
        elif tag == "br":
            parts.append(" ")
        elif tag in BLOCKS or not found[2] and tag not in VOID and any(_marks(tag, found[4], here.inside)):
            close_block()
            links = 0
            if found[2]:
                if opened[tag]:
                    up = here
                    while up.tag != tag:
                        up = up.parent
                    leave(up)
            elif tag not in VOID:
                if here.tag == "p" or here.tag in ENDED_BY.get(tag, ()):
                    leave(here)
                dropped, names = _marks(tag, found[4], here.inside)
                here = Element(tag, here, here.dropped or dropped, names)
                elements.append(here)
                opened[tag] += 1
        elif found[2] and here.tag == tag and here.parent is not None:
            close_block()
            leave(here)
    add(html[end:])
    close_block()
    return elements, blocks


def _without_furniture(blocks: list[tuple[Element, str, int]]) -> list[tuple[Element, str, int]]:
    """The blocks outside furniture; a name under which most of the text lies does not count as furniture."""
    if not any(element.names for element, _, _ in blocks):
        return blocks
    own = [block for block in blocks if FOREIGN.isdisjoint(block[0].names)] or blocks
    held: Counter[str] = Counter()
    for element, text, linked in own:
        for name in element.names:
            held[name] += len(text) - linked
    half = sum(len(text) - linked for _, text, linked in own) / 2
    furniture = {name for name, chars in held.items() if chars < half or not chars}
    return [block for block in own if furniture.isdisjoint(block[0].names)]


def _measure(elements: list[Element], blocks: list[tuple[Element, str, int]]) -> None:
    """Pass points to the nearest ancestors and sums of characters to all."""
    for element, text, linked in blocks:
        element.chars += len(text)
        element.linked += linked
        if linked * 2 <= len(text) and (element.tag in PROSE or len(text) >= LONG):
            element.prose += len(text)
        points = 1 + text.count(",") + min(len(text) / 100, 3)
        up = element.parent or element
        for level in range(1, LEVELS + 1):
            up.points += points / level
            up = up.parent
            if up is None:
                break
    for element in reversed(elements):
        if element.parent is not None:
            element.parent.chars += element.chars
            element.parent.linked += element.linked
            element.parent.prose += element.prose


def _articles(elements: list[Element]) -> set[Element]:
    """The elements that hold the article; several if a page is made of ``article`` elements of similar size."""
    best = max(elements, key=Element.score)
    around = [best]
    while around[-1].parent is not None:
        around.append(around[-1].parent)
    for tag in ("article", "main"):
        found = [element for element in around if element.tag == tag]
        if found:
            enough = 0.2 * (found[-1].chars - found[-1].linked)
            return {found[-1]} | {e for e in elements if e.tag == tag and not e.is_links()
                                  and e.chars and e.chars - e.linked >= enough}
    return {next(element for element in around if element.prose == around[-1].prose)}


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, one per line; empty if there is none.

    Character references are decoded, and white space inside a block becomes
    one space.
    """
    elements, blocks = _text_blocks(html or "")
    blocks = _without_furniture(blocks)
    if not blocks:
        return ""
    _measure(elements, blocks)
    kept = _articles(elements)
    for element in elements:
        if element.parent in kept and (element.tag in PARTS and not element.topics or not element.is_links()):
            kept.add(element)
    return "\n".join(text for element, text, _ in blocks if element in kept)


def extract_text(pages: DataFrame, html: str = "html", out: str = "text") -> DataFrame:
    """``pages`` with the main text of each whole page; null or empty pages have an empty text.

    Pages are read where they lie. A column named like ``out`` is replaced.
    """

    @F.pandas_udf("string")
    def read(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(page) for page in batch], dtype=object)

    return pages.withColumn(out, read(F.col(html)))
