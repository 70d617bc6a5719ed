"""The main text of web pages, by the distribution of text over lines.

Markup is stripped so that every block of the page becomes a line; lines of
menus, notices, forms and other furniture count as empty. Text lengths are
summed over sliding windows of lines. Where the sum surges, a stretch of text
begins; where it dives to nothing, the stretch ends. The article runs from the
first to the last stretch that holds a fair share of text. If the longest one
stands in an element marked as an article, all marked text is taken instead.
"""

from __future__ import annotations

import re
from html import unescape

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.llm.staging import map_texts

#: Lines in a window; as many empty lines end a stretch.
WINDOW_LINES = 3
#: Characters in a window at which a stretch begins.
SURGE_CHARS = 60
#: Share of the longest stretch's text that another stretch must reach.
FAIR_SHARE = 0.25

# A tag ends at the first ">" outside a quoted value. Whatever a page leaves open ends with the page, and nothing is
# tried twice, so the time stays proportional to the page however broken it is.
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|"""
                   r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)""", re.S)
# Elements whose content is never text, up to their own end tag.
RAW = frozenset("script style noscript template textarea title svg iframe object canvas select "
                "annotation annotation-xml".split())
# Elements that stand around the main text.
FURNITURE = frozenset("nav footer aside form menu dialog button head".split())
# Elements inside a line; all others begin a new one.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr "
                   "math semantics menclose merror mfrac mi mn mo mover mpadded mphantom mroot mrow ms mspace msqrt mstyle "
                   "msub msubsup msup mtable mtd mtext mtr munder munderover".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Words in a class, id or role that mark furniture.
NAMED = re.compile(
    r"(?:^|[\s_-])(?:ads?|adbox|adslot|adverts?|advertisement|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|"
    r"footer|menu|modal|nav|navbar|navigation|newsletter|notices?|popup|promo|promotion|related|replies|respond|search|share|"
    r"sharing|sidebar|signup|social|sponsored|sponsor|subscribe|toolbar|widget)(?=$|[\s_-])", re.I)
# Elements that hold text themselves. Their ids are often made from their own words, such as search-and-rescue, so only a
# class that is nothing but a furniture word counts there.
TEXT = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre figcaption caption td th".split())
# The same for elements that hold an article: only names of comments and teasers.
OTHER_ARTICLE = re.compile(r"(?:^|[\s_-])(?:comments?|repl(?:y|ies)|related|teaser|promo|sponsored)(?=$|[\s_-])", re.I)
# Names of the head of a site, where they stand outside the article.
SITE_HEAD = re.compile(r"(?:^|\s)(?:(?:site|top|global)[_-])?(?:header|masthead)(?=$|\s)", re.I)
# Names that only tell what stands elsewhere, such as has-sidebar.
MODIFIER = re.compile(r"(?<!\S)(?:(?:has|no|with|without)[_-]\S*|comments?[_-](?:open|closed))(?!\S)", re.I)
HUMP = re.compile(r"(?<=[a-z])(?=[A-Z])")
ANCHOR = re.compile(r"<(/?)a(?=[\s/>])", re.I)
LINKS = re.compile(r"(?<![\w-])href\s*=", re.I)
NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
CLASS = re.compile(NAMES.pattern.replace("class|id|role", "class|role"), re.I)
HOLDERS = frozenset(("article", "main"))
# Elements that hold parts of a page.
BOXES = frozenset("div section td".split())


def _is_furniture(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in FURNITURE or tag == "header" and not in_article:
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    if tag in TEXT:
        return any(NAMED.fullmatch(word) for a, b, c in CLASS.findall(attributes) for word in (a or b or c).split())
    names = [MODIFIER.sub("", HUMP.sub("-", a or b or c)) for a, b, c in NAMES.findall(attributes)]
    if tag == "article":
        return any(map(OTHER_ARTICLE.search, names))
    return any(NAMED.search(name) or not in_article and SITE_HEAD.search(name) for name in names)


def page_lines(page: str) -> list[tuple[str, int, bool]]:
    """(text, characters inside links without white space, whether in an article) of every line.

    Furniture outside articles and the borders of articles give empty lines, but
    not furniture after which text goes on in the same element.
    """
    lines: list[tuple[str, int, bool]] = []
    parts: list[str] = []
    linked = at = article = 0
    skipped, depth = "", 0  # the furniture element being skipped, and how deep it is nested in itself
    in_link = open_link = False  # an open link, one without an end, ends with its line
    begun = False  # whether an article has begun
    # Open boxes: how many lines of text came before each. The page itself is the first.
    boxes, told = [0], 0
    last = lowest = 0  # the box of the last text, and the outermost one reached since
    resumed: list[int] = []  # boxes of the furniture since the last text; -1 where nothing can go on
    after = 0  # lines up to the last text

    def end_line() -> None:
        nonlocal linked, told, last, lowest, after, in_link, open_link
        if parts:
            if text := " ".join(unescape("".join(parts)).split()):
                here = len(boxes) - 1
                if resumed and all(0 < box <= lowest or box == 0 and 0 in (last, here) for box in resumed):
                    del lines[after:]
                resumed.clear()
                lines.append((text, linked, article > 0))
                told, last, lowest, after = told + 1, here, here, len(lines)
            parts.clear()
        linked = 0
        in_link, open_link = in_link and not open_link, False

    def gap(box: int = -1) -> None:
        lines.extend([("", 0, False)] * WINDOW_LINES)
        resumed.append(box if told > boxes[box] else -1)

    def add(text: str) -> None:
        nonlocal linked
        if not skipped and text:
            parts.append(text)
            linked += in_link and len("".join(unescape(text).split()))

    while match := TOKEN.search(page, at):
        add(page[at:match.start()])
        at = match.end()
        tag = (match[2] or "").lower()
        if not tag:
            continue
        closing = bool(match[1])
        if tag in RAW and not closing:
            end = re.compile(rf"</{tag}(?=[\s/>])[^>]*+(?:>|\Z)", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif skipped:
            if tag == skipped:
                depth += -1 if closing else 1
                if not depth:
                    skipped = ""
            elif tag in HOLDERS and not closing and not begun and not _is_furniture(tag, match[3], False):
                skipped, article, begun = "", 1, True  # furniture that was never closed ends where the article begins
                gap()
        elif not closing and _is_furniture(tag, match[3], article > 0):
            if tag not in VOID and not match[3].endswith("/"):
                if tag not in INLINE:
                    end_line()
                    if not article:
                        gap(len(boxes) - 1)
                skipped, depth = tag, 1
        elif tag == "a":
            in_link = not closing and not match[3].endswith("/") and bool(LINKS.search(match[3]))
            if in_link:
                end = ANCHOR.search(page, at)
                open_link = not (end and end[1])
        elif tag not in INLINE:
            end_line()
            if tag in HOLDERS:
                if article == closing:  # the first one opens, or the last one closes
                    gap()
                article = max(0, article + (-1 if closing else 1))
                begun = True
            if tag in BOXES:
                if not closing:
                    boxes.append(told)
                elif len(boxes) > 1:
                    boxes.pop()
                    lowest = min(lowest, len(boxes) - 1)
    add(page[at:])
    end_line()
    return lines


def stretches(lengths: list[int], window: int = WINDOW_LINES, surge: int = SURGE_CHARS) -> list[tuple[int, int]]:
    """(first line, line after the last) of every stretch between a surge and the next dive.

    The sum over a window that starts at a line surges when it reaches ``surge``
    and dives when it falls to zero. Lines just before the surge that belong to
    the same run of text, such as a heading, are part of the stretch.
    """
    sums, total = [0] * len(lengths), 0
    for i in range(len(lengths) - 1, -1, -1):
        total += lengths[i] - (lengths[i + window] if i + window < len(lengths) else 0)
        sums[i] = total
    found, begin, surged = [], None, False
    for i, value in enumerate([*sums, 0]):
        if value == 0:
            if surged:
                found.append((begin, i))
            begin, surged = None, False
        else:
            begin = i if begin is None else begin
            surged = surged or value >= surge
    return found


def main_text(page: str) -> str:
    """The article of a page, its lines joined by one space; empty if there is none.

    The longest stretch of the whole page decides. If the page marks it as an
    article, all marked text is taken, so short parts of it stay; a marked
    teaser beside a longer story doesn't hide the story.
    """
    lines = page_lines(page)
    # A line that is mostly links is a menu, unless the page marks it as part of an article.
    lengths = [len(text) if inside or 2 * linked <= len(text) - text.count(" ") else 0 for text, linked, inside in lines]
    found = stretches(lengths) or stretches(lengths, surge=1)
    if not found:
        return ""
    sizes = [sum(lengths[a:b]) for a, b in found]
    begin, end = found[sizes.index(max(sizes))]
    if any(lengths[i] and lines[i][2] for i in range(begin, end)):
        return " ".join(text for (text, _, inside), length in zip(lines, lengths) if inside and length)
    fair = [span for span, size in zip(found, sizes) if size >= FAIR_SHARE * max(sizes)]
    return " ".join(lines[i][0] for i in range(fair[0][0], fair[-1][1]) if lengths[i])


def extract_main_text(pages: DataFrame, key: str = "page_id", html: str = "html") -> DataFrame:
    """(key, text, n_chars) of every page. A null page counts as empty and gives an empty text."""
    def of_batch(texts: list[bytes]) -> dict[str, object]:
        found = [main_text(t.decode("utf-8", "replace")) for t in texts]
        return {"text": found, "n_chars": [len(t) for t in found]}

    return map_texts(pages, key, html, "text string, n_chars bigint", of_batch)


def main_text_job(spark, folder: str) -> DataFrame:
    """The main text of every web page, beside its address."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    page = F.struct("page_id", "url").alias("page")
    return extract_main_text(pages.select(page, "html"), "page").select("page.page_id", "page.url", "text", "n_chars")
