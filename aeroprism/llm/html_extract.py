"""Main text of web pages.

A page is cut into blocks. Areas that their element or class marks as menus,
adverts, comments and the like are left out, but a class never hides the only
article. Of the other blocks, the first pass
decides by link density, length and stop-word density; the second pass gives
short undecided blocks the label of the nearest decided neighbour.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from aeroprism.llm.arrow import map_rows

# Frequent words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be by for from has he in is it not of on or that the this to was were which with you
als am auf aus bei das dem den der des die ein eine einer es für ich im ist mit nicht sich sie sind und von war zu
au aux avec ce ces dans du elle en est et il je la le les mais ne nous ou par pas plus pour que qui se sur un une
al como con de del el ella era las lo los más no o para pero por se si sin su sus y
""".split())

# Elements whose content is never shown as text.
UNSEEN = frozenset("""script style noscript template title textarea select option iframe object svg math canvas
audio video button""".split())
# Elements that hold something other than the article.
SIDE = frozenset("nav footer aside form dialog menu".split())
# Words that mark such areas if a name in class, id or role has no others.
SIDE_NAMES = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment
comments commentlist consent contentinfo cookie cookies copyright disclaimer disqus footer form gdpr hidden login
masthead menu modal nav navbar navigation newsletter notice notices notification pager pagination popup promo
promotion recommended related replies reply respond search share sharebar sharing sidebar signup social sponsor
sponsored subscribe toolbar widget""".split())
# Words that say nothing beside them, as in post-comments or share-buttons.
NEUTRAL = frozenset("""area article bar block box button buttons container content entry inner items links list outer page
post posts section site wrap wrapper""".split())
HEADINGS = tuple(f"h{i}" for i in range(1, 7))
BLOCKS = frozenset("""address article aside blockquote body caption center dd details div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol p pre section summary table tbody td tfoot
th thead tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CLOSED_BY_NEXT = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr",),
                  "th": ("tr",)}

NAME = re.compile(r"/?([a-zA-Z][^\s/>]*)")
REST = re.compile(r"""(?:"[^"]*"|'[^']*'|[^>"'])*+>""")
MARKS = re.compile(r"""\b(class|id|role|itemprop|aria-hidden|hidden|style)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.I)

LINKED = 0.4
# Within the article, links among other words are text.
ALL_LINKED = 0.8
LONG, STOPS = 70, 0.1


@dataclass
class Block:
    main: bool
    parts: list[str] = field(default_factory=list)
    heading: bool = False
    linked: int = 0
    links: set[int] = field(default_factory=set)
    text: str = ""


def _marks(attributes: str) -> tuple[bool, bool, bool]:
    """Whether a tag's attributes hide it, name a side area, and name the main area."""
    hidden = side = main = False
    for name, value in MARKS.findall(attributes):
        name, value = name.lower(), value.strip("\"'").lower()
        if name in ("class", "id", "role", "itemprop"):
            names = (set(re.findall(r"[a-z]+", x)) for x in value.split())
            side |= any(words & SIDE_NAMES and words <= SIDE_NAMES | NEUTRAL for words in names)
            main |= value in ("main", "articlebody")
        elif name == "style":
            hidden |= "display:none" in value.replace(" ", "")
        else:
            hidden |= value in ("", "true", "hidden")
    return hidden, side, main


def blocks(html: str, names_everywhere: bool = True) -> list[Block]:
    """The visible blocks outside side areas, in page order.

    Names mark side areas everywhere or only within the main area. They never
    mark the main element or an article that isn't part of another.
    """
    found: list[Block] = []
    stack: list[tuple[str, bool, bool]] = []  # name, in a side area, in the main area
    opened: dict[str, int] = {}
    links, seen_links, quotes, at, end = 0, 0, True, 0, len(html)

    def area() -> tuple[bool, bool]:
        return stack[-1][1:] if stack else (False, False)

    def pop_to(depth: int) -> None:
        nonlocal links
        for name, _, _ in stack[depth:]:
            opened[name] -= 1
            links -= name == "a"
        del stack[depth:]

    def close(name: str, within: tuple[str, ...] = ()) -> None:
        if opened.get(name):
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == name:
                    return pop_to(depth)
                if stack[depth][0] in within:
                    return None
        return None

    def say(text: str) -> None:
        side, main = area()
        if text and not side:
            if not found or fresh[0]:
                found.append(Block(main, heading=any(opened.get(h) for h in HEADINGS)))
                fresh[0] = False
            found[-1].parts.append(text)
            if links:
                found[-1].linked += len(text.strip())
                found[-1].links.add(seen_links)

    fresh = [True]
    while at < end:
        tag = html.find("<", at)
        if tag < 0:
            say(html[at:])
            break
        say(html[at:tag])
        if html.startswith("<!--", tag):
            stop = html.find("-->", tag + 4)
            at = end if stop < 0 else stop + 3
            continue
        name = NAME.match(html, tag + 1)
        if not name:
            if html[tag + 1:tag + 2] in ("!", "?", "/"):
                stop = html.find(">", tag)
                at = end if stop < 0 else stop + 1
            else:
                say("<")
                at = tag + 1
            continue
        rest = REST.match(html, name.end()) if quotes else None
        if rest:
            at = rest.end()
        else:  # an open quote: from here on, tags end at the next >
            quotes = False
            stop = html.find(">", name.end())
            at = end if stop < 0 else stop + 1
        kind, attributes = name[1].lower(), html[name.end():at - 1]
        if kind == "br":
            say(" ")
            continue
        if kind in BLOCKS:
            fresh[0] = True
        if html[tag + 1] == "/":
            close(kind)
            continue
        if kind in UNSEEN:
            stop = re.compile(rf"</{kind}[\s/>]", re.I).search(html, at)
            at = html.find(">", stop.start()) + 1 or end if stop else end
            continue
        if kind in VOID:
            continue
        if kind in BLOCKS:
            close("p", ("div", "section", "article", "li", "td"))
        if kind in CLOSED_BY_NEXT:
            close(kind, CLOSED_BY_NEXT[kind])
        side, main = area()
        hidden, named, center = _marks(attributes) if attributes.strip() else (False, False, False)
        if kind == "main" or kind == "article" and not opened.get("article"):
            named = False
        if kind not in ("html", "body"):
            side |= hidden or named and (names_everywhere or main) or kind in SIDE or kind == "header" and not main
        stack.append((kind, side, main or center or kind in ("article", "main")))
        opened[kind] = opened.get(kind, 0) + 1
        links += kind == "a"
        seen_links += kind == "a"
    for block in found:
        block.text = " ".join(unescape("".join(block.parts)).split())
    return [b for b in found if b.text]


def fluent(block: Block) -> bool:
    """Whether the text has the stop words of running text in a known language."""
    words = re.findall(r"\w+", block.text.lower())
    return sum(w in STOP_WORDS for w in words) >= STOPS * len(words)


def decide(block: Block, foreign: bool = False) -> bool | None:
    """First pass: article text, boilerplate, or None for undecided.

    Stop words count outside the article, unless the page is in an unknown language.
    """
    if block.linked > (ALL_LINKED if block.main else LINKED) * len(block.text):
        return None if block.main and (block.heading or len(block.links) < 2) else False
    if len(block.text) < LONG:
        return None
    return True if block.main or foreign or fluent(block) else None


def main_text(html: str | None) -> str:
    """The article's blocks, one a line; empty if there is none.

    Where the page marks an article or main area, other areas don't count.
    Undecided blocks with no decided neighbour are text. Within the article,
    headings and single linked lines are text, runs of links are not, and they say
    nothing about the blocks beside them. A page is in an unknown language if most of
    its long texts lack the stop words.
    """
    found = blocks(html or "")
    if not any(b.main and decide(b) for b in found):  # an area with a side name may hold the article
        inner = blocks(html or "", names_everywhere=False)
        if any(b.main and decide(b) for b in inner):
            found = inner
    if any(b.main for b in found):
        found = [b for b in found if b.main]
    long = [b for b in found if len(b.text) >= LONG and b.linked <= LINKED * len(b.text)]
    foreign = sum(len(b.text) * (-1 if fluent(b) else 1) for b in long) > 0
    labels = [decide(b, foreign) for b in found]
    links = [b.main and not b.heading and b.linked > ALL_LINKED * len(b.text) for b in found]
    for i, link in enumerate(links):  # lines of links in a row
        if link and (links[i - 1:i] == [True] or links[i + 1:i + 2] == [True]):
            labels[i] = False
    decided = [i for i, x in enumerate(labels) if x or x is False and not found[i].main]
    kept, k = [], 0
    for i, (block, label) in enumerate(zip(found, labels)):
        while k < len(decided) and decided[k] < i:
            k += 1
        if label is None:
            near = [(abs(j - i), not labels[j]) for j in decided[max(k - 1, 0):k + 1]]
            label = not min(near)[1] if near else True
        if label:
            kept.append(block.text)
    return "\n".join(kept)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """``(id_col, url_col, text)``, one row per page; null html gives no text."""
    rows = pages.select(id_col, url_col, F.col(html_col).alias("html"))
    schema = StructType([rows.schema[id_col], rows.schema[url_col], StructField("text", StringType())])
    return map_rows(rows, schema, lambda: lambda key, url, html: (key, url, main_text(html)))
