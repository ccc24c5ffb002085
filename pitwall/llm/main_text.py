"""The main text of web pages, by two passes over their blocks.

A page is cut into blocks at its block-level tags.  The first pass labels a block by what surrounds it, by the share
of its text inside links, its length and its share of stop words.  Blocks that this leaves open, mostly short ones, take
the label of the nearest decided blocks in the second pass.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

MOST_LINKED, LONG_CHARS, STOP_SHARE = 0.5, 70, 0.2
#: Text in what looks like a menu, notice or advert counts so many times less when the main element is chosen.
MARKED_DISCOUNT = 4

#: Frequent short words of English, German, French, Spanish, Italian, Portuguese and Dutch.
STOP_WORDS = frozenset("""
a about all also an and are as at be been but by can for from had has have he her his i if in into is it its more no not of on
one or our she so that the their there they this to was we were what when which who will with would you
aber als am an auch auf aus bei das dass dem den der des die du ein eine einem einen einer er es für hat ich im in ist mit nach
nicht noch oder sich sie sind so und uns von war was wie wir wird zu zum zur über
au aux avec ce ces cette dans de des du elle en est et il ils je la le les leur mais ne nous on ou par pas plus pour qu que qui
sa se ses son sont sur un une vous à été
al como con de del el ella en es esta este ha la las lo los más no o para pero por que se si sin sobre son su sus también un una y
ai che col da dal dei della di e gli ha i il le nel non per più si sono alla
ao as com da das do dos em foi mais na nas não nos os pela pelo seu sua uma às é
aan dat de een en het hij ik is met niet ook op te van voor worden zijn
""".split())

_SKIPPED = {"script", "style", "noscript", "template", "svg", "math", "iframe", "object", "canvas", "textarea", "select", "title", "audio", "video"}
_ASIDE = {"nav", "header", "footer", "aside", "form", "button", "menu", "dialog", "fieldset"}
_MAIN = {"article", "main"}
_BLOCKS = _ASIDE | _MAIN | {"address", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "head", "hr", "html", "legend", "li", "ol", "option", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Words in class, id or role that mark menus, notices, adverts, comments and the like.
_BOILERPLATE = re.compile(
    r"(?<![a-z])(?:ad|ads|advert|adverts|advertisement|advertising|alert|banner|breadcrumb|breadcrumbs|comment|comments|complementary|contentinfo|cookie|cookies|consent|disqus|footer"
    r"|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|notices|pagination|pager|popup|promo|promoted|related|replies|search|share|sharing|sidebar|social|sponsor|sponsored|subscribe|toolbar|widget)(?![a-z])", re.I)
_COMMENTS = re.compile(r"(?<![a-z])(?:comment|comments|disqus|replies)(?![a-z])", re.I)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?=\s|=|$|/)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
# A tag ends before the next one starts, so markup that is never closed is passed over once, not once for each tag.
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^<>]*>|<(/?)([a-zA-Z][^\s/<>]*)((?:[^<>"']++|"[^"]*+"|'[^']*+'|["'])*+)>""", re.S)
_WORD = re.compile(r"[^\W\d_]+")


@dataclass
class Region:
    """The page, or an article or main element in it, with its unlinked text outside inner ones (``own``) and inside as well (``whole``)."""

    parent: Region | None = None
    article: bool = False
    marked: Marked | None = None
    own: int = 0
    whole: int = 0
    card: bool = False
    main: bool = False


@dataclass
class Marked:
    """An element whose names hold a boilerplate word, inside the marked element ``parent``."""

    parent: Marked | None
    comments: bool
    in_comments: bool
    holds_main: bool = False
    unlinked: int = 0
    aside: bool = False


@dataclass
class Block:
    """The text between two block-level tags; ``good`` is None while undecided."""

    region: Region
    aside: bool
    marked: Marked | None = None
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""
    good: bool | None = None

    @property
    def unlinked(self) -> int:
        return len(self.text) - self.text.count(" ") - self.linked


def blocks_of(page: str) -> list[Block]:
    """All blocks with text, in page order; text that is never shown is left out."""
    found, open_tags, at, links = [], [], 0, 0
    asides, open_names = 0, Counter()
    marked, all_marked = None, []
    region = page_region = Region()
    regions = [region]
    block = Block(region, False)

    def add(raw: str) -> None:
        if raw:
            text = html.unescape(raw)
            block.parts.append(text)
            if links:
                block.linked += len("".join(text.split()))

    def cut() -> Block:
        block.text = " ".join("".join(block.parts).split())
        if block.text:
            found.append(block)
        return Block(region, asides > 0, marked)

    while m := _MARKUP.search(page, at):
        add(page[at:m.start()])
        at, tag = m.end(), (m[2] or "").lower()
        if not tag:
            continue
        if tag in _SKIPPED and not m[1]:
            end = None if m[3].endswith("/") else re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = end.end() if end else at if m[3].endswith("/") else len(page)
        elif tag == "br":
            block.parts.append(" ")
        elif tag == "a":
            links = 0 if m[1] else 1
        elif m[1]:
            if open_names[tag]:
                while open_tags:
                    name, aside, marked, region = open_tags.pop()
                    asides -= aside
                    open_names[name] -= 1
                    if name == tag:
                        break
            if tag in _BLOCKS:
                links, block = 0, cut()
        elif tag in _BLOCKS or tag not in _VOID and m[3]:
            names = " ".join(a or b or c for a, b, c in _NAMES.findall(m[3])) if m[3] else ""
            named = tag not in ("body", "html", "main") and bool(_BOILERPLATE.search(names))
            aside = tag in _ASIDE or bool(m[3]) and tag not in ("body", "html") and bool(_HIDDEN.search(m[3]))
            if tag == "header" and region is not page_region and not named:
                aside = False  # an article's own heading
            if tag == "p":  # paragraphs end where the next one starts
                while open_tags and open_tags[-1][0] == "p":
                    _, was_aside, marked, region = open_tags.pop()
                    asides -= was_aside
                    open_names["p"] -= 1
            if tag not in _VOID:
                open_tags.append((tag, aside, marked, region))
                asides += aside
                open_names[tag] += 1
                if named:
                    comments = bool(_COMMENTS.search(names))
                    marked = Marked(marked, comments, comments or bool(marked and marked.in_comments))
                    all_marked.append(marked)
                if tag in _MAIN:
                    region = Region(region, tag == "article", marked)
                    regions.append(region)
            if tag in _BLOCKS or aside or named:
                block = cut()
    rest = page[at:]
    add(rest[:cutoff] if (cutoff := rest.find("<")) >= 0 and re.match(r"<[a-zA-Z/!]", rest[cutoff:]) else rest)
    cut()
    _choose_main(found, regions)
    _set_aside(found, all_marked)
    return found


def _choose_main(blocks: list[Block], regions: list[Region]) -> None:
    """Find the article and main elements that hold the page's text (outer ones come first in ``regions``).

    Articles with less text than the article or main element around them are comments or cards; those directly on the page
    are cards if the page has more than twice as much text outside.  Of the rest the largest holds the text, with
    what is around it and with others at least half as large.
    """
    for b in blocks:
        if not b.aside and not (b.marked and b.marked.in_comments):
            b.region.own += b.unlinked // (1 if b.marked is b.region.marked else MARKED_DISCOUNT)
    for r in reversed(regions):
        r.whole += r.own
        if r.parent:
            r.parent.whole += r.whole
    largest: dict[int, int] = {}
    for r in regions[1:]:
        largest[id(r.parent)] = max(largest.get(id(r.parent), 0), r.whole)
    for r in regions[1:]:
        least = r.parent.own if r.parent.parent else r.parent.own / 2
        r.card = r.parent.card or largest[id(r.parent)] < least
    texts = [r for r in regions[1:] if not r.card and r.own]
    best = max(texts, key=lambda r: r.own, default=None)
    inside_best: set[int] = {id(best)}
    for r in regions:
        if id(r.parent) in inside_best:
            inside_best.add(id(r))
    for r in texts:
        if r is best or 2 * r.own >= best.own and id(r) not in inside_best:
            while r.parent and not r.main:
                r.main = True
                if r.marked:
                    r.marked.holds_main = True
                r = r.parent
    for b in blocks:
        b.aside |= b.region.article and not b.region.main


def _set_aside(blocks: list[Block], all_marked: list[Marked]) -> None:
    """Set aside what lies in marked elements (outer ones first), except in those that hold the page's main element or most of its text.

    Comments can be longer than the text they are about, so their length doesn't count.
    """
    total = 0
    for b in blocks:
        if not b.aside:
            total += b.unlinked
            if b.marked:
                b.marked.unlinked += b.unlinked
    for m in reversed(all_marked):
        if m.parent:
            m.parent.unlinked += m.unlinked
            m.parent.holds_main |= m.holds_main
    for m in all_marked:
        m.aside = bool(m.parent and m.parent.aside) or not m.holds_main and (m.comments or 2 * m.unlinked <= total)
    for b in blocks:
        b.aside = b.aside or bool(b.marked and b.marked.aside)


def _first_pass(blocks: list[Block]) -> None:
    """If the long blocks together have too few stop words, the page's language is none of the listed ones, and length decides alone."""
    has_main = any(b.region.main and not b.aside for b in blocks)
    long, all_words, all_stops = [], 0, 0
    for b in blocks:
        if b.aside or has_main and not b.region.main or b.linked > MOST_LINKED * (b.linked + b.unlinked):
            b.good = False
        elif len(b.text) >= LONG_CHARS:
            words = _WORD.findall(b.text.lower())
            stops = sum(w in STOP_WORDS for w in words)
            long.append((b, stops >= STOP_SHARE * len(words)))
            all_words, all_stops = all_words + len(words), all_stops + stops
    for b, enough in long:
        if enough or all_stops < STOP_SHARE * all_words:
            b.good = True


def _second_pass(blocks: list[Block]) -> None:
    """Open blocks follow the nearest decided ones before and after; what a page sets aside has no say, and a tie counts as text.

    If the first pass found no text at all, lists of links don't vote away the little that there is.
    """
    has_main = any(b.region.main for b in blocks)
    voters = [(k, b.good) for k, b in enumerate(blocks) if b.good is not None and not b.aside and (b.region.main or not has_main)]
    if not any(good for _, good in voters):
        voters = []
    following = 0
    for k, b in enumerate(blocks):
        while following < len(voters) and voters[following][0] < k:
            following += 1
        if b.good is None:
            near = voters[max(0, following - 1):following] + voters[following:following + 1]
            b.good = b.region.main or not near or any(good for _, good in near)


def main_text(page: str | None) -> str:
    """The page's main text: one line for each block, white space inside a block as one space; empty for null."""
    blocks = blocks_of(page or "")
    _first_pass(blocks)
    _second_pass(blocks)
    return "\n".join(b.text for b in blocks if b.good)


def extract_main_text(page: Column) -> Column:
    """``main_text`` of every whole page."""
    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py()) for p in pages], pa.string())

    return extract(page)
