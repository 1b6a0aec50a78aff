"""Main text of web pages by block rules in two passes.

A page is read as blocks: the text between block-level tags.  The first pass
decides blocks by the role their markup names (menus, forms, comments, ...),
then by link density, length and the share of stop words.  Short blocks stay
undecided and, in the second pass, take the label of the nearest decided
block.  Good blocks are joined in page order.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from .texts import map_texts

MAX_LINK_DENSITY = 0.33
SHORT_CHARS = 70
MIN_STOP_WORDS = 0.2

# Frequent function words of English, German, Spanish and French.
STOP_WORDS = frozenset(
    """
    a an and are as at be by for from had has have he her his in is it its not of on or she that the they this to was were which will with you
    aber als am auch auf aus bei das dem den der des die durch ein eine einen er es für im in ist mit nach nicht sich sie sind und von war wie wird zu zum zur
    al como con de del el en entre es esta este la las lo los más no o para pero por que se ser sin sobre son su sus un una y ya
    au aux avec ce ces cette dans des du elle est et il ils je la le les leur mais ne nous ou par pas plus pour qui sa ses son sont sur une vous
    """.split()
)
# Elements whose text is never part of a page's article.
SIDE_TAGS = frozenset("nav footer aside form button select label dialog menu noscript".split())
# Classes, ids and roles that mark menus, adverts, notices, forms and comments.
SIDE_NAMES = frozenset(
    """
    ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies disqus footer
    login menu modal nav navbar navigation newsletter notice pager pagination popup promo promoted recommended related replies reply respond
    search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget widgets
    """.split()
)
# Page heads are left out too, unless they stand inside the article.
HEAD_NAMES = frozenset("header masthead".split())
# Such names also stand behind the place they take on the page and before a part of theirs: site-footer, comment-list.
# Other compounds describe the element or its surroundings: has-sidebar, category-social, comments-open.
PLACES = "article blog bottom entry global main page post primary secondary site top"
PARTS = "area bar block box button buttons container group icons inner item items links list posts section text title unit wrap wrapper"
MAIN_TAGS = frozenset("article main".split())
INLINE_TAGS = frozenset(
    """
    a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q ruby rp rt s samp small span strike strong sub sup time tt u
    var wbr
    """.split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements whose end tag may be missing, and the start tags that end them; any block ends a paragraph.
IMPLIED_ENDS = {
    "li": frozenset(["li"]),
    "dt": frozenset(["dt", "dd"]),
    "dd": frozenset(["dt", "dd"]),
    "td": frozenset(["td", "th", "tr", "tbody", "tfoot"]),
    "th": frozenset(["td", "th", "tr", "tbody", "tfoot"]),
    "tr": frozenset(["tr", "tbody", "tfoot"]),
}
# Classes and ids of the element that holds a page's main text.
MAIN_NAMES = frozenset("main main-content main-article main-text content-main site-main page-main".split())

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(script|style|template|textarea|title|svg|math|iframe|object|audio|video|canvas)\b[^>]*>.*?(?:</\1\s*>|\Z)
    |<(/?)([a-z][^\s/>]*)((?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+)>
    |<[!?/][^>]*>""",
    re.S | re.I | re.X,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=]|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)
_WORD = re.compile(r"[a-z]+")


def _compounds(names: frozenset[str]) -> re.Pattern:
    places, own, parts = ("|".join(sorted(x)) for x in (PLACES.split(), names, PARTS.split()))
    return re.compile(f"(?:(?:{places})-)*(?:{own})(?:-(?:{own}|{parts}))*")


_SIDE, _HEAD = _compounds(SIDE_NAMES), _compounds(HEAD_NAMES)


@dataclass
class Block:
    """White-space normalized text, the characters of it inside links, and where it stands."""

    text: str
    linked: int
    side: bool
    main: bool


def page_blocks(html: str) -> list[Block]:
    """The non-empty blocks of a page in order; scripts, styles and comments are gone."""
    blocks: list[Block] = []
    words: list[str] = []
    linked = 0
    stack: list[tuple[str, bool, bool, bool]] = []
    side = named = main = in_link = False
    breaks = 0

    def ended_by(start: str) -> int:
        """The depth to which a start tag ends open elements that lack their end tag."""
        depth = len(stack)
        for at in range(len(stack) - 1, -1, -1):
            tag = stack[at][0]
            if start in IMPLIED_ENDS.get(tag, ()) or (tag == "p" and start not in INLINE_TAGS):
                depth = at
            elif tag not in INLINE_TAGS and tag not in IMPLIED_ENDS:
                break
        return depth

    def close() -> None:
        nonlocal words, linked
        text = " ".join(unescape("".join(words)).split())
        if text:
            blocks.append(Block(text, min(linked, len(text)), side or named, main))
        words, linked = [], 0

    def add(text: str) -> None:
        nonlocal linked, breaks
        words.append(text)
        if not text.isspace():
            breaks = 0
            if in_link:
                linked += len(" ".join(text.split()))

    at = 0
    for m in _TOKEN.finditer(html):
        if m.start() > at:
            add(html[at : m.start()])
        at = m.end()
        if m[3] is None:
            continue
        tag, ends = m[3].lower(), bool(m[2])
        if tag == "br":
            breaks += 1
            words.append(" ")
            if breaks > 1:
                close()
            continue
        if tag == "a":
            in_link = not ends
        inline = tag in INLINE_TAGS
        if not inline:
            close()
        if tag in VOID_TAGS:
            continue
        if ends:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == tag:
                    if stack[depth][1:] != (stack[depth - 1][1:] if depth else (False, False, False)):
                        close()
                    del stack[depth:]
                    side, named, main = stack[-1][1:] if stack else (False, False, False)
                    break
            continue
        if tag in ("html", "body"):
            continue
        depth = ended_by(tag)
        if depth < len(stack):
            del stack[depth:]
            side, named, main = stack[-1][1:] if stack else (False, False, False)
        names = [_WORD.findall(t) for v in _NAMES.findall(m[4]) for t in v.lower().split()]
        whole = ["-".join(n) for n in names]
        aside = tag in SIDE_TAGS or bool(_HIDDEN.search(m[4])) or (not main and tag == "header")
        # A name alone never excludes an article, nor does that of a wrapper exclude the page's main element.
        marked = tag not in MAIN_TAGS and any(_SIDE.fullmatch(n) or (not main and _HEAD.fullmatch(n)) for n in whole)
        if not inline or aside or marked:
            close()
        stack.append((tag, side or aside, marked or (named and tag != "main"), main or tag in MAIN_TAGS or not MAIN_NAMES.isdisjoint(whole)))
        side, named, main = stack[-1][1:]
    add(html[at:])
    close()
    return blocks


def decide(block: Block, has_main: bool) -> bool | None:
    """First pass: True for article text, False for the rest of the page, None if too short to tell."""
    if block.side or (has_main and not block.main):
        return False
    if block.linked > MAX_LINK_DENSITY * len(block.text):
        return None if block.main and block.linked < len(block.text) else False
    if len(block.text) < SHORT_CHARS:
        return None
    words = [w.strip(".,;:!?\"'()#$%&*").lower() for w in block.text.split()]
    dense = sum(w in STOP_WORDS for w in words) >= MIN_STOP_WORDS * len(words)
    return True if dense or block.main else len(block.text) > 3 * SHORT_CHARS or None


def main_text(html: str | None) -> str:
    """The article of a page: its good blocks joined by an empty line, or an empty text."""
    blocks = page_blocks(html or "")
    # A main element with less text than the rest of the page holds does not hide that rest.
    inside = sum(len(b.text) for b in blocks if b.main and not b.side)
    has_main = inside > 0 and inside >= sum(len(b.text) for b in blocks if not b.main and decide(b, False))
    first = [decide(b, has_main) for b in blocks]
    decided = [i for i, label in enumerate(first) if label is not None and not blocks[i].side]
    good = []
    at = 0
    for i, (block, label) in enumerate(zip(blocks, first)):
        if label is None:
            while at < len(decided) and decided[at] < i:
                at += 1
            near = decided[max(0, at - 1) : at + 1]
            distance = min((abs(j - i) for j in near), default=0)
            labels = [first[j] for j in near if abs(j - i) == distance and (not has_main or blocks[j].main)]
            label = any(labels) or not labels
        if label:
            good.append(block.text)
    return "\n\n".join(good)


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every page; a null or empty page gives an empty text."""

    def convert(part: pa.RecordBatch) -> dict:
        texts = [main_text(h) for h in part.column(0).to_pylist()]
        return {"page_id": part.column(1), "url": part.column(2), "text": texts, "n_chars": pa.array(map(len, texts), pa.int64())}

    return map_texts(pages.select("html", "page_id", "url"), convert, "page_id long, url string, text string, n_chars long")
