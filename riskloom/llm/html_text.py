"""The main text of web pages, by the distribution of text over their lines.

Markup is stripped so that every block element becomes a line. Text of menus, adverts and the like counts
as no text. The lengths of neighbouring lines are summed over a sliding window: the sums surge where an
article begins and dive to nothing where it ends, and the text between those points is kept. Article and
main elements are evidence, not proof: lines in one that holds much of the page's text surge however short they
are, and a small one, as around the teaser of another story, has to surge by itself.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 3
# A surge reaches this many characters, or half the highest sum on a page of little text.
SURGE = 80

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)"""
    r"""|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<rest>(?:(?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*+))>"""
    r"""|<[!?/][^>]*+>"""
    r"""|<[a-zA-Z!?/][^>]*+\Z""", re.S)
ATTRIBUTE = re.compile(r"""(?i)\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""")

# Elements that lie within a line of text; all others begin a new line.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark
    q rp rt ruby s samp small span strike strong sub sup time tt u var wbr""".split())
# Elements whose content is no markup.
RAW = frozenset("script style textarea title xmp".split())
# Elements that hold no text of the article.
ASIDE = frozenset("""aside button canvas dialog footer form head iframe menu nav noscript object select svg
    template""".split())
# Elements that are named for the article or the whole page, whatever their class says.
WHOLE = frozenset("html body main article".split())
# Names in a class, id or role that mark such elements too.
ASIDE_WORDS = frozenset("""ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment
    commentlist comments complementary consent contentinfo cookie cookies disqus footer header masthead menu modal
    nav navbar navigation newsletter notice notification pager pagination popup promo promoted related replies search
    share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
# Words that form such names together with the ones above: "site-footer", "share-buttons", "post-comments".
PAGE_PARTS = frozenset("bottom desktop global left main mobile right site sticky top".split())
LAYOUT_WORDS = PAGE_PARTS | frozenset("""area article articles bar block body box button buttons container entry form
    google icons inner item items link links list page post posts primary secondary section slot stories story text
    unit wrap wrapper""".split())
# Parts of an article have these too ("post-header", "text-widget"), so they only go with parts of a page.
AMBIGUOUS = frozenset({"header", "widget"})
NOT_AN_ARTICLE = frozenset({"comment", "comments", "ad", "advert", "sponsored", "promo"})


def _names_aside(name: str, words: frozenset[str]) -> bool:
    """Whether a name is one of ``words`` or made up of them and words for layout."""
    parts = {p for p in re.split("[-_]+", name) if p.strip("0123456789x")}
    found = parts & words
    return bool(found) and parts - found <= (PAGE_PARTS if found <= AMBIGUOUS else LAYOUT_WORDS)


def _is_aside(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element holds a menu, advert, form, comments or other matter beside the article."""
    if name in ASIDE or (name == "header" and not in_article):
        return True
    if name in WHOLE and name != "article" or name in INLINE or not attributes:
        return False
    names = " ".join(next(filter(None, m.groups()[1:]), "") for m in ATTRIBUTE.finditer(attributes)).lower().split()
    words = NOT_AN_ARTICLE if name in ("article", "header") else ASIDE_WORDS - {"header"} if in_article else ASIDE_WORDS
    return any(_names_aside(n, words) for n in names)


def page_lines(html: str) -> list[tuple[str, int, int]]:
    """Each line's text, its length, which is zero for text beside the article, and the number of the
    outermost article or main element around it, which is zero if there is none."""
    lines: list[tuple[str, int, int]] = []
    text: list[str] = []
    linked = articles = element = depth = 0
    in_link = False
    aside = ""

    def end_line() -> None:
        nonlocal linked
        line = " ".join("".join(text).split())
        if line:
            beside = aside or (not articles and linked * 2 > len(line))
            lines.append((line, 0 if beside else len(line), element if articles else 0))
        text.clear()
        linked = 0

    def add(part: str) -> None:
        nonlocal linked
        if part:
            text.append(part := unescape(part))
            linked += len(part.strip()) * in_link

    at = 0
    while found := MARKUP.search(html, at):
        add(html[at:found.start()])
        at = found.end()
        name = (found["name"] or "").lower()
        if not name:
            continue
        ends = bool(found["end"])
        if name == "br":
            text.append(" ")
        elif name not in INLINE:
            end_line()
        if name == "a":
            in_link = not ends
        if name in RAW and not ends:
            close = re.compile(rf"</{name}\b[^>]*>?", re.I).search(html, at)
            at = close.end() if close else len(html)
        elif aside:
            if name == aside and not found["rest"].endswith("/"):
                depth += -1 if ends else 1
                aside = aside if depth else ""
        elif not ends and _is_aside(name, found["rest"], articles > 0):
            aside, depth = name, 1
        elif name in ("article", "main"):
            element += not ends and not articles
            articles = max(0, articles + (-1 if ends else 1))
    add(html[at:])
    end_line()
    return lines


def main_text(html: str | None) -> str:
    """The article's blocks, joined by an empty line; empty if there is none."""
    lines, size = page_lines(html or ""), Counter()
    for _, length, element in lines:
        size[element] += length
    much = max(size.values(), default=0) / 2
    # (text, length, what it counts for); a small element stands apart from the lines around it.
    scored, last = [], 0
    for text, length, element in lines:
        small = element if size[element] < much else 0
        if small != last:
            scored += [("", 0, 0)] * (WINDOW - 1)
        last = small
        scored.append((text, length, length + SURGE * bool(length and element and not small)))
    sums = [sum(n for _, _, n in scored[i:i + WINDOW]) for i in range(len(scored))]
    needed = min(SURGE, max(sums, default=0) / 2)
    kept, at = [], 0
    while at < len(scored):
        dive = at
        while dive < len(scored) and sums[dive] and (dive == at or scored[dive][0]):
            dive += 1
        if dive > at and max(sums[at:dive]) >= needed:
            kept += [text for text, length, _ in scored[at:dive] if length]
        at = max(dive, at + 1)
    return "\n\n".join(kept)


def extract_pages(pages: DataFrame) -> DataFrame:
    """Per page: page_id, url, text and n_chars, its number of code points.

    Whole pages are read, whatever their length. A null, empty or textless page has an empty text.
    Repeated rows give repeated results, other columns are ignored, an empty
    table gives an empty result.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")) \
        .mapInArrow(extract, "page_id long, url string, text string, n_chars long")
