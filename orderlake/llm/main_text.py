"""The main text of web pages by their line-block distribution.

Markup is stripped to lines of text, one per block element. Sums of text length
over a sliding window of lines rise steeply where an article begins (surge) and
fall to nothing where it ends (dive); the lines between are the main text.

Names in the markup weigh lines. A menu, form, advert, sidebar or comment section counts as
empty lines, so that its surroundings don't run together with it, unless it encloses an
article or main element or is the only text there is. Elements whose name merely
contains such a word, like ``share-price``, are judged by the length of their text. Blocks with
no more than adverts or share bars between them are one text, however short some of them are.

The article or main element with the most text vouches for it. Text outside has to rise
higher than the element's, as where such an element holds only a teaser.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

WINDOW = 3
SURGE = 86

# A comment, a tag with its name and attributes, or an instruction.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)",
    re.DOTALL)
ATTRIBUTE = re.compile(r"([a-zA-Z-]+)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)")

# Elements whose content is not markup, and is no text of the page.
RAW = frozenset("script style noscript template textarea title iframe object svg math xmp".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements with an end tag that authors may leave out; they never hold a menu or the like as a whole.
LOOSE = frozenset("p li dt dd tr td th thead tbody tfoot option".split())
BOILERPLATE = frozenset("nav footer aside form menu dialog button select head".split())
# Words in class, id or role that name something other than the article, also as a part of a longer name.
NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs consent cookie cookies footer menu nav navbar "
    "navigation newsletter pagination sidebar sponsor sponsored subscribe complementary contentinfo".split())
COMMENT_NAMES = frozenset("comment comments disqus replies reply responses".split())
# Words that do so alone. As a part of a longer name they say little.
WEAK_NAMES = frozenset("notice popup promo related share sharing social teaser toolbar widget".split())
HEADER_NAMES = frozenset("header masthead".split())
# Those of them that stand in the middle of a text.
INSERTS = frozenset(
    "ad ads advert advertisement adverts newsletter promo related share sharing social sponsor sponsored subscribe "
    "teaser toolbar widget".split())


@dataclass
class Region:
    """An element that may not belong to the article, or one that should hold it."""

    sure: bool = True
    may_enclose: bool = True
    encloses: bool = False
    size: int = 0
    linked: int = 0

    def is_boilerplate(self, surge: int) -> bool:
        return not self.encloses if self.sure else self.size <= surge or 2 * self.linked > self.size


@dataclass
class Line:
    text: str
    links: bool
    article: Region | None = None
    within: tuple[Region, ...] = ()


def _names(attributes: str) -> tuple[set[str], set[str]]:
    """The names in class, id and role, and the words they consist of."""
    values = {k.lower(): v.strip("\"'").lower() for k, v in ATTRIBUTE.findall(attributes)}
    whole = " ".join(values.get(k, "") for k in ("class", "id", "role")).split()
    return set(whole), {part for name in whole for part in re.split(r"[^a-z]+", name)}


def _suspect(name: str, attributes: str, in_article: bool) -> Region | None:
    """What speaks against the element's text, if anything does."""
    whole, parts = _names(attributes) if attributes else (set(), set())
    if name in ("html", "body", "main"):
        return None
    if parts & COMMENT_NAMES and not (name == "article" and not in_article and not whole & COMMENT_NAMES):
        return Region(may_enclose=False)
    if name == "article":
        return None
    if name in BOILERPLATE or name == "header" and not in_article or parts & NAMES or whole & WEAK_NAMES \
            or not in_article and parts & HEADER_NAMES:
        return Region()
    return Region(sure=False) if parts & WEAK_NAMES else None


def page_lines(page: str) -> list[Line]:
    """The page's lines, with the elements they are in that matter.

    Gaps are lines without text; one that ends a text, unlike an advert in it, counts as links.
    """
    lines: list[Line] = []
    parts: list[str] = []
    linked = at = links = 0
    stack: list[tuple[str, Region | None]] = []
    within: list[Region] = []
    articles: list[Region] = []  # open ones, the outermost first

    def end_line() -> None:
        nonlocal linked
        if text := " ".join(html.unescape("".join(parts)).split()):
            lines.append(Line(text, 2 * linked > len(text), articles[0] if articles else None, tuple(within)))
            for region in (*within, *articles[:1]):
                region.size += len(text)
                region.linked += min(linked, len(text))
        parts.clear()
        linked = 0

    def leave(name: str, region: Region | None) -> None:
        if name in ("article", "main") and articles:
            articles.pop()
            lines.extend([Line("", True)] * (0 if articles else WINDOW))
        if region:
            within.pop()

    while at < len(page):
        found = MARKUP.search(page, at)
        text = page[at:found.start() if found else len(page)]
        if text:
            parts.append(text)
            linked += len(text) if links else 0
        if not found:
            break
        at = found.end()
        closing, name, attributes = found[1], (found[2] or "").lower(), found[3] or ""
        if not name:
            continue
        if name in RAW and not closing:
            if not attributes.endswith("/"):
                end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.IGNORECASE).search(page, at)
                at = end.end() if end else len(page)
            continue
        if name in INLINE:
            links = max(0, links + (-1 if closing else 1)) if name == "a" else links
            if name == "br":
                parts.append(" ")
            if name != "span" or name in VOID:
                continue
        suspect = None if closing or name in LOOSE else _suspect(name, attributes, bool(articles))
        if name not in INLINE or suspect:
            end_line()
        if name in VOID or name in LOOSE:
            continue
        if not closing:
            if suspect and not within:
                insert = name == "button" or name not in BOILERPLATE and bool(_names(attributes)[1] & INSERTS)
                lines.extend([Line("", not insert)] * (0 if articles else WINDOW))
            stack.append((name, suspect))
            if suspect:
                within.append(suspect)
            if name in ("article", "main"):
                lines.extend([Line("", True)] * (0 if articles else WINDOW))
                articles.append(Region())
                if all(region.may_enclose for region in within):
                    for region in within:
                        region.encloses = True
        elif any(name == open_name for open_name, _ in stack):
            if any(region for open_name, region in stack[-1:] if open_name == name):
                end_line()
            while (top := stack.pop())[0] != name:
                leave(*top)
            leave(*top)
    end_line()
    return lines


def main_text(page: str | None, surge: int = SURGE) -> str:
    """The main text of one page: its blocks joined by an empty line; "" if there is none.

    Text outside an article begins where a window of lines holds more than ``surge`` characters, or
    more than half of what the fullest window holds.
    """
    lines = page_lines(page or "")
    judged = [line for line in lines if not any(r.is_boilerplate(surge) for r in line.within)]
    if not any(line.text for line in judged):
        # Some sites put the whole page into a form or an element with a misleading name.
        total = sum(len(line.text) for line in lines)
        judged = [line for line in lines if not any(2 * r.size <= total or 2 * r.linked > r.size or not r.may_enclose for r in line.within)]
    return _risen_text(judged, surge)


def _risen_text(lines: list[Line], least: int) -> str:
    sizes: dict[int, int] = {}
    for line in lines:
        if line.article:
            sizes[id(line.article)] = sizes.get(id(line.article), 0) + len(line.text)
    main = max(sizes, key=sizes.get, default=None)
    inside = [main is not None and id(line.article) == main for line in lines]
    lengths = [0 if line.links and not own else len(line.text) for line, own in zip(lines, inside)] + [0] * WINDOW
    blocks = [sum(lengths[i:i + WINDOW]) for i in range(len(lines))] + [0]
    in_article = max((block for block, own in zip(blocks, inside) if own), default=0)
    surge = max(min(least, max(blocks) / 2), in_article)
    kept, text, rises, last, at = [], [], False, -1, 0
    while at < len(lines):
        # Windows rise from empty at the surge point and have run empty at the dive point.
        end = at
        while blocks[end]:
            end += 1
        found = [i for i in range(at, end) if lengths[i]]
        if found:
            if any(line.links for line in lines[last + 1:found[0]]):
                kept += text if rises else []
                text, rises = [], False
            text += [lines[i].text for i in found]
            rises |= inside[found[0]] or max(blocks[at:end]) > surge
            last = found[-1]
        at = end + 1
    return "\n\n".join(kept + text if rises else kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages(page_id, url, html)``.

    Null, empty and text-free pages give an empty text. Unclosed tags and cut-off
    pages are read as far as they go. Other columns are ignored.
    """
    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(p.as_py()) for p in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["page_id", "url", "text"])

    kinds = {f.name: f.dataType.simpleString() for f in pages.schema}
    return pages.select("page_id", "url", "html").mapInArrow(
        extracted, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")
