"""Main text of web pages by the distribution of their line blocks.

Markup is stripped to lines, one for each block of text, without the parts that markup itself calls something else
(navigation, forms, adverts, comments of readers and the like). Sums of text lengths over a sliding window of lines surge
where the article begins and dive where it ends. The lines between are kept. So are the other lines of the same article
element, and short lines next to them, up to the first one that mostly holds links.

A page is read once from front to back, so broken markup costs no more time than any other.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

TAG = re.compile(r"<(/?)([a-zA-Z][a-zA-Z0-9:-]*)")
QUOTE_OR_END = re.compile("[\"'>]")
#: Elements whose content is no text of the page.
RAW = {
    name: re.compile(rf"</{name}\s*>", re.IGNORECASE)
    for name in "script style textarea noscript template iframe title svg math select canvas object".split()
}
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: A new one of these ends an open one of the same kind.
SIBLINGS = frozenset("p li dt dd tr td th option".split())
ARTICLES = frozenset(["article", "main"])
#: Elements that hold something other than the article.
ASIDE = frozenset("nav footer aside form button dialog menu".split())
#: The same, as words in class or role.
ASIDE_NAMES = re.compile(
    r"""(?<![a-z])(?:
    ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|alert|popup|modal|overlay|newsletter|subscribe
    |subscription|signup|login|nav|navbar|navigation|menu|breadcrumbs?|sidebar|side-bar|widget|footer|masthead|toolbar
    |comments?|commentlist|disqus|respond|reply|replies|share|sharing|social|related|recommended|pagination|pager|search
    |complementary|contentinfo|skip-link)(?![a-z])""",
    re.IGNORECASE | re.VERBOSE,
)
NAMES = re.compile(r"""(?<![\w-])(class|role|id)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
#: Headings give their ids, and those of their sections, from what they say.
TITLED = frozenset("section h1 h2 h3 h4 h5 h6 p li dt dd figure table".split())
RIGHTS = re.compile(r"\s*(?:©|\(c\)|copyright\b|all rights reserved)", re.IGNORECASE)
#: Lines in a window.
WINDOW = 3
#: A window belongs to the article if it holds at least this share of the fullest one.
SURGE = 0.2


class Line(NamedTuple):
    text: str
    length: int  # without the text of links
    article: int  # innermost article or main element, 0 outside
    outermost: int  # the same, outermost


class _Open(NamedTuple):
    """An open element: what holds for the text in it."""

    name: str
    hidden: bool
    linked: bool
    called: int  # innermost element whose name in class, role or id is one of an aside, 0 for none
    article: int
    outermost: int


def _is_called_aside(name: str, attributes: str, inside: bool) -> bool:
    """Whether class, role or id say so. An id counts only as a whole, and not where it may come from a heading."""
    for found in NAMES.finditer(attributes):
        value = found[2] or found[3] or found[4] or ""
        if found[1].lower() != "id":
            if ASIDE_NAMES.search(value):
                return True
        elif name not in TITLED and ASIDE_NAMES.search(value) or name == "section" and not inside and ASIDE_NAMES.fullmatch(value):
            return True
    return False


def _tags(html: str) -> Iterator[tuple[int, int, str, str, str]]:
    """Place and end of all markup, with slash, name and attributes of tags. A tag that is cut off ends with the page."""
    at, end, quotes = html.find("<"), len(html), {'"': True, "'": True}
    while at >= 0:
        if html.startswith("<!--", at):
            close = html.find("-->", at + 4)
            close = end if close < 0 else close + 3
            yield at, close, "", "", ""
        elif tag := TAG.match(html, at):
            close = tag.end()
            while (stop := QUOTE_OR_END.search(html, close)) and stop[0] != ">":
                # A quoted value may hold ">"; a quote without a partner is a character like any other.
                partner = html.find(stop[0], stop.end()) if quotes[stop[0]] else -1
                quotes[stop[0]] = partner >= 0
                close = partner + 1 if partner >= 0 else stop.end()
            attributes, close = html[tag.end() : stop.start() if stop else end], stop.end() if stop else end
            name = tag[2].lower()
            if not tag[1] and name in RAW:
                content = RAW[name].search(html, close)
                close, name = content.end() if content else end, ""
            yield at, close, tag[1], name, attributes
        elif html[at + 1 : at + 2] in ("/", "!", "?"):
            close = html.find(">", at)
            close = end if close < 0 else close + 1
            yield at, close, "", "", ""
        else:
            close = at + 1  # a less-than sign
        at = html.find("<", close)


def page_lines(html: str) -> list[Line]:
    """The blocks of text outside elements that are known to be no article.

    An element that only its class, role or id calls something else stays if it holds the fullest article or main
    element or, on a page without these, most of the text.
    """
    pieces: list[tuple[str, _Open] | None] = []  # None ends a line
    stack, open_tags = [_Open("", False, False, 0, 0, 0)], Counter()
    around, article_in, sizes, held = [0], {}, Counter(), Counter()
    at = articles = 0
    for start, end, slash, name, attributes in _tags(html):
        pieces.append((html[at:start], stack[-1]))
        at = end
        if not name:
            continue
        if name not in INLINE:
            pieces.append(None if name != "br" else ("\n", stack[-1]))
        if slash:
            if open_tags[name]:
                while stack[-1].name != name:
                    open_tags[stack.pop().name] -= 1
                open_tags[stack.pop().name] -= 1
            continue
        if name in VOID:
            continue
        if name in SIBLINGS and stack[-1].name == name:
            open_tags[stack.pop().name] -= 1
        outer = stack[-1]
        called, article = outer.called, outer.article
        if name not in ("html", "body", *ARTICLES) and _is_called_aside(name, attributes, article > 0):
            around.append(called)
            called = len(around) - 1
        elif name in ARTICLES:
            if _is_called_aside(name, attributes, True):
                around.append(called)
                called = len(around) - 1
            else:
                articles += 1
                article, article_in[articles] = articles, called
        hidden = outer.hidden or name in ASIDE or name == "header" and not outer.article
        linked = name == "a" or outer.linked and name in INLINE
        stack.append(_Open(name, hidden, linked, called, article, outer.outermost or article))
        open_tags[name] += 1
    pieces += [(html[at:], stack[-1]), None]

    for piece in pieces:
        if piece and not piece[1].hidden:
            size = len(piece[0].strip())
            sizes[piece[1].article] += size
            held[piece[1].called] += size
    total = sizes.total()
    fullest = max((a for a in sizes if a), key=sizes.__getitem__, default=0)
    for i in range(len(around) - 1, 0, -1):
        held[around[i]] += held[i]
    shown = [True] + [False] * (len(around) - 1)
    if fullest:
        i = article_in[fullest]
        while i:
            shown[i], i = True, around[i]
    else:
        shown[1:] = [2 * held[i] > total for i in range(1, len(around))]
    for i in range(1, len(around)):
        shown[i] &= shown[around[i]]
    return list(_joined(pieces, shown))


def _joined(pieces: list[tuple[str, _Open] | None], shown: list[bool]) -> Iterator[Line]:
    texts: list[str] = []
    own, place = 0, None
    for piece in pieces:
        if piece is None:
            if text := " ".join(unescape("".join(texts)).split()):
                yield Line(text, own, place.article, place.outermost)
            texts.clear()
            own, place = 0, None
        elif piece[0] and not piece[1].hidden and shown[piece[1].called]:
            texts.append(piece[0])
            if size := len(piece[0].strip()):
                place = place or piece[1]
                own += 0 if piece[1].linked else size


def main_text(html: str) -> str:
    """The lines of the article, joined by line feeds; empty if the page has no text."""
    lines = page_lines(html)
    by_element = Counter()
    for line in lines:
        by_element[line.outermost] += line.length
    outermost = max((e for e in by_element if e), key=by_element.__getitem__, default=0)
    if 3 * by_element[outermost] >= by_element.total() > 0:
        lines = [line for line in lines if line.outermost == outermost]
    lengths = [line.length for line in lines]
    sums = [sum(lengths[i : i + WINDOW]) for i in range(len(lines))]
    least = max(1.0, SURGE * max(sums, default=0))
    regions: list[tuple[int, int, int]] = []  # text length, surge, dive
    start = None
    for i, total in enumerate([*sums, 0]):
        if start is None and total >= least:
            start = i
        elif start is not None and total < least:
            first = next((k for k in range(start, i) if lengths[k] >= least / WINDOW), start)
            regions.append((sum(lengths[first:i]), first, i))
            start = None
    if not regions:
        return "\n".join(line.text for line in lines)
    _, surge, dive = max(regions, key=lambda region: region[0])
    in_article = Counter()
    for line in lines[surge:dive]:
        in_article[line.article] += line.length
    article = max(in_article, key=in_article.__getitem__)
    own = [i for i, line in enumerate(lines) if surge <= i < dive or article and line.article == article]
    belongs = lambda line: 2 * line.length >= len(line.text) and line.article in (0, article, lines[own[0]].outermost) and not RIGHTS.match(line.text)
    first, last = own[0], own[-1]
    while first and belongs(lines[first - 1]):
        first -= 1
    while last + 1 < len(lines) and belongs(lines[last + 1]):
        last += 1
    kept = {*range(first, own[0]), *own, *range(own[-1] + 1, last + 1)}
    return "\n".join(lines[i].text for i in sorted(kept))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return page_id, url, text and n_chars (code points) of every page; null html has an empty text."""
    source = pages.select("page_id", "url", "html")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html or "") for html in batch.column(2).to_pylist()]
            columns = [*batch.columns[:2], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text", "n_chars"])

    kind = source.schema["page_id"].dataType.simpleString()
    return source.mapInArrow(extract, f"page_id {kind}, url string, text string, n_chars long")
