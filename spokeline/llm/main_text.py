"""The main text of web pages, by the distribution of text over their lines.

Markup is stripped so that each block of a page is a line. Text lengths are summed
over a sliding window of lines; the main text begins where the sum first surges past
a threshold and ends where it last dives below it. Text of links doesn't count as
length. All text between stays, and so do short lines right before and after it, such
as a title, a list or a closing sentence; only runs of links are left out.

Menus, page headers and footers, sidebars, notices, adverts, forms and reader comments
are left out by their tags, roles and class names. Where a page marks its article, only
that is measured. Of its lines only runs of links before the surge or after the dive go.
"""

from __future__ import annotations

import html
import re
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.llm.corpus import slices

WINDOW = 3
SURGE = 80

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+>|[^>]*(?:>|\Z))""", re.S
)
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
HIDDEN = re.compile(r"""\shidden(?=[\s>=/])|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)

# Elements whose content is no text of the page, up to their end tag.
RAW = set("script style title textarea noscript template iframe object svg math select canvas audio video".split())
# Elements that are left out with all they hold.
ASIDE = set("nav footer aside form dialog menu button".split())
# Words in class names, ids and roles of elements that are left out.
ASIDE_NAMES = set(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo promotion recommended related search share sharing sidebar signup social sponsor sponsored
    subscribe subscription toolbar widget""".split()
)
# Words that such a name may hold besides; with any other word it names a subject, as in "related-work".
NEUTRAL = set(
    """area article bar block body bottom box button buttons container content entry footer group header holder icons inner
    item items left links list main of page panel post posts right section site sticky text thread top wrap wrapper""".split()
)
# Inside an article an id is mostly the anchor of a heading; only these words count there.
ARTICLE_IDS = set("ad ads advert comment comments disqus".split())
# Elements that hold others and tell where text belongs.
HOLDERS = ASIDE | set("article body div figure header html main ol section span table td ul".split())
# Elements within a line.
INLINE = set(
    """a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q rp rt ruby s samp
    small span strike strong sub sup time tt u var wbr""".split()
)


def left_out(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in ASIDE or tag == "header" and not in_article:
        return True
    if tag in ("html", "body", "main", "article") or not attributes:
        return False
    for kind, value in NAMES.findall(attributes):
        asides = ARTICLE_IDS if in_article and kind.lower() == "id" else ASIDE_NAMES
        for name in value.strip("\"'").split():
            words = set(re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", name).lower()))
            if words & asides and words <= asides | NEUTRAL:
                return True
    return bool(HIDDEN.search(" " + attributes))


def page_lines(page: str) -> list[tuple[str, int, bool]]:
    """``(text, length without links, in an article)`` of the blocks that aren't left out."""
    lines: list[tuple[str, int, bool]] = []
    held: list[tuple[str, bool, bool]] = []  # open holders: tag, left out, in an article
    out = article = heading = False
    parts: list[str] = []
    unlinked: list[str] = []
    link_depth, at = 0, 0

    def end_line():
        nonlocal parts, unlinked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            length = len(text)
            if len(unlinked) < len(parts):
                rest = " ".join(html.unescape("".join(unlinked)).split())
                length = len(rest) if any(map(str.isalnum, rest)) else 0  # else it only separates links
            lines.append((text, length, article))
        parts, unlinked = [], []

    while at < len(page):
        m = MARKUP.search(page, at)
        text = page[at : m.start() if m else len(page)]
        if text and not out:
            parts.append(text)
            if not link_depth or heading and article:  # an article's title may link to it
                unlinked.append(text)
        if not m:
            break
        at, tag = m.end(), (m[2] or "").lower()
        if not tag:
            continue
        closes = m[1] == "/"
        if tag not in INLINE:
            end_line()
            link_depth = 0
            heading = not closes and re.fullmatch("h[1-6]", tag) is not None
        elif tag == "br":
            parts.append(" ")
            unlinked.append(" ")
        elif tag == "a":
            link_depth = 0 if closes else 1
        if tag in RAW and not closes:
            end = re.compile(rf"</{re.escape(tag)}[^>]*(?:>|\Z)", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag in HOLDERS and not closes and not m[3].endswith("/>"):
            aside = out or left_out(tag, m[3], article)
            if aside and not out:
                end_line()
            held.append((tag, aside, article or tag in ("article", "main")))
        elif tag in HOLDERS and any(h[0] == tag for h in held):
            while held.pop()[0] != tag:
                pass
        _, out, article = held[-1] if held else ("", False, False)
    end_line()
    return lines


def main_text(page: str) -> str:
    lines = page_lines(page)
    marked = any(in_article for _, _, in_article in lines)
    if marked:
        lines = [line for line in lines if line[2]]
    lengths = [length for _, length, _ in lines]
    surges = [k for k in range(len(lines)) if sum(lengths[k : k + WINDOW]) >= SURGE]
    if not surges:  # a page of a few words
        return "\n".join(text for text, length, _ in lines if length or marked)
    first, last = surges[0], min(surges[-1] + WINDOW, len(lines)) - 1
    # The outer windows may reach over links; short lines that adjoin the text belong to it.
    while not lengths[first]:
        first += 1
    while not lengths[last]:
        last -= 1
    while first and lengths[first - 1]:
        first -= 1
    while last + 1 < len(lines) and lengths[last + 1]:
        last += 1
    kept: list[str] = []
    for has_text, run in groupby(range(len(lines)), lambda k: lengths[k] > 0):
        places = list(run)
        within = first <= places[0] and places[-1] <= last
        # More links in a row are a menu, unless an article has them in the middle of its text.
        if (has_text or len(places) < WINDOW or marked and within) and (within or marked):
            kept += [lines[k][0] for k in places]
    return "\n".join(kept)


def main_texts(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``(<id_col>, url, text)`` for every row of ``pages``.

    Blocks are joined by line breaks, white space inside them is one space. A null
    or empty page has an empty text; repeated rows keep their own.
    """
    rows = pages.select(F.col(id_col).alias("id"), "url", F.coalesce(html_col, F.lit("")).alias("html"))
    kind = rows.schema["id"].dataType.simpleString()

    def extract(batches):
        import pyarrow as pa

        for whole in batches:
            for batch in slices(whole, "html"):
                texts = [main_text(page) for page in batch.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), batch.column("url"), pa.array(texts, pa.string())], names=["id", "url", "text"]
                )

    return rows.mapInArrow(extract, f"id {kind}, url string, text string").withColumnRenamed("id", id_col)
