"""Main text of web pages by the ratio of text to nodes on each tag path.

A page's blocks are grouped by their path of block elements from the root.
Text length and punctuation per block, smoothed between neighbouring paths of
the page, tell paths of running text from menus and notices.  The innermost
element that holds all of that text is the article.  Where a page marks its
article, the marked element is taken whole; much shorter ones beside it are
teasers, and those inside it are comments.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cabtrail.llm.arrow import add_column

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)[^>]*>?",
    re.S,
)
_LABELS = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Elements inside a line of text; all others start a block.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is not page text.
_UNREAD = frozenset("script style noscript template textarea title svg iframe object select math canvas audio video".split())
# Elements that may also wrap a whole page.
_WRAPPERS = frozenset("form fieldset".split())
_ASIDE = frozenset("nav header footer aside form menu dialog button fieldset head".split())
# Words in class, id and role names of page parts that are not the article, "responses" or "comment-list".
_ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "contentinfo cookie cookies consent copyright discussion disqus footer gdpr impressum imprint masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo promoted related replies responses search share sharing "
    "sidebar signup social sponsor sponsored subscribe teaser teasers thread toolbar widget".split()
)
# Words that may stand beside them; any other word makes it the name of a topic, as in "related-work" or "cookie-recipe".
_PART_WORDS = frozenset(
    "area article articles bar block bottom box button buttons content container entry form global group header inner item "
    "items js left links list main page panel post posts primary reader right secondary section site top user wrap wrapper".split()
)
# An element that opens ends these if they are still open.
_ENDS = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}}
_MARKS = re.compile(r"[.,;:!?。，；：！？、]")


class _Block:
    __slots__ = ("path", "nodes", "parts", "linked", "asides")

    def __init__(self, path: tuple[str, ...], nodes: tuple[int, ...], asides: tuple[int, ...]):
        self.path, self.nodes, self.parts, self.linked, self.asides = path, nodes, [], 0, asides


def _is_aside(tag: str, attributes: str, stack: list) -> bool:
    if tag in _ASIDE:
        return not (tag == "header" and any(open_tag in ("article", "main") for open_tag, *_ in stack))
    return tag not in ("html", "body", "article", "main") and _has_aside_name(attributes)


def _has_aside_name(attributes: str) -> bool:
    if "=" not in attributes:
        return False
    names = " ".join(a or b or c for a, b, c in _LABELS.findall(attributes))
    for name in names.split():
        parts = {part.lower() for part in _NAME_PARTS.findall(name) if len(part) > 1}
        if parts & _ASIDE_NAMES and parts <= _ASIDE_NAMES | _PART_WORDS:
            return True
    return False


def _marked_article(found: list[tuple[_Block, str]]) -> list[int]:
    """Places of the blocks in the page's marked article, none if the page marks none that holds a fair part of its text.

    Several long articles all stay.  One with less than half the text of the longest, or of the one around it, goes.
    """
    held: dict[int, int] = defaultdict(int)
    within = [[n for tag, n in zip(block.path, block.nodes, strict=True) if tag == "article"] for block, _ in found]
    whole = 0
    for (block, text), nodes in zip(found, within, strict=True):
        size = max(0, len(text) - block.linked)
        whole += size
        for node in nodes:
            held[node] += size
    longest = max((held[nodes[0]] for nodes in within if nodes), default=0)
    if 5 * longest < whole or not longest:
        return []
    return [
        i for i, nodes in enumerate(within)
        if nodes and all(2 * held[node] >= around for node, around in zip(nodes, [longest, *(held[n] for n in nodes)], strict=False))
    ]


def _with_headline(found: list[tuple[_Block, str]], places: list[int]) -> str:
    """The blocks at ``places``; if they hold no headline, the nearest one before them comes first."""
    headed = any({"h1", "h2"} & set(found[i][0].path) for i in places)
    before = [] if headed or not places else [i for i in range(places[0]) if "h1" in found[i][0].path][-1:]
    return "\n".join(found[i][1] for i in before + places)


def _without_asides(blocks: list[_Block], wrappers: set[int], articles: list[tuple[int, ...]]) -> list[_Block]:
    """The blocks outside menus and other parts around the article.

    A name or tag does not make an aside of an element that holds the page's
    article, or most of its running text if no article is marked.  ``articles``
    lists the possible asides around each marked one.
    """
    held: dict[int, int] = defaultdict(int)
    whole = 0
    for block in blocks:
        if all(node in wrappers for node in block.asides) or articles:
            size = max(0, len(" ".join("".join(block.parts).split())) - block.linked)
            whole += size
            for node in block.asides:
                held[node] += size
    around = {node for asides in articles for node in asides}
    if articles:
        free = {node for node in around if (node in wrappers and () not in articles) or 2 * held[node] > whole}
    else:
        free = {node for node in wrappers if 2 * held[node] > whole}
    return [block for block in blocks if free.issuperset(block.asides)]


def page_blocks(page: str) -> list[_Block]:
    """The readable blocks of a page in order, without scripts, menus and other parts around the article."""
    blocks: list[_Block] = []
    stack: list[tuple[str, int, tuple[int, ...]]] = []  # open block elements: tag, number, possible asides around the content
    wrappers: set[int] = set()  # possible asides that may also hold the article
    articles: list[tuple[int, ...]] = []
    current, number, at, links = None, 0, 0, 0
    length = len(page)
    while at < length:
        tag = _TAG.search(page, at)
        end = tag.start() if tag else length
        if end > at:
            if current is None:
                current = _Block(tuple(t for t, *_ in stack), tuple(n for _, n, _ in stack), stack[-1][2] if stack else ())
                blocks.append(current)
            current.parts.append(page[at:end])
            current.linked += (end - at) * (links > 0)
        if tag is None:
            break
        at = tag.end()
        closing, name, attributes = tag.group(1) or tag.group(4), tag.group(2) or tag.group(5), tag.group(3) or ""
        if name is None:
            continue
        name = name.lower()
        if name == "a":
            links = 0 if closing else 1
        elif name == "br" and current is not None:
            current.parts.append(" ")
        if name in _INLINE:
            continue
        if name in _UNREAD and not closing:
            stop = re.compile(rf"</{re.escape(name)}[^>]*>", re.I).search(page, at)
            at = stop.end() if stop else (at if attributes.endswith("/") else length)
            continue
        current = None
        if closing:
            if any(t == name for t, *_ in stack):
                while stack.pop()[0] != name:
                    pass
            continue
        while stack and stack[-1][0] in _ENDS.get(name, {"p"}):
            stack.pop()
        if name not in _VOID:
            number += 1
            asides = stack[-1][2] if stack else ()
            if _is_aside(name, attributes, stack):
                asides += (number,)
                if name not in _ASIDE or name in _WRAPPERS:
                    wrappers.add(number)
            elif name in ("article", "main") and not _has_aside_name(attributes):
                articles.append(asides)
            stack.append((name, number, asides))
    return _without_asides(blocks, wrappers, articles)


def main_text(page: str) -> str:
    """The article of a page: one line per block, white space collapsed, character references decoded."""
    found = []
    for block in page_blocks(page):
        text = " ".join(html.unescape("".join(block.parts)).split())
        if text:
            found.append((block, text))
    if not found:
        return ""
    if marked := _marked_article(found):
        return _with_headline(found, marked)
    # Text and punctuation per block of each path; text inside links counts against a path.
    totals: dict[tuple[str, ...], list[float]] = defaultdict(lambda: [0.0, 0.0, 0.0])
    for block, text in found:
        total = totals[block.path]
        total[0] += max(0, len(text) - 2 * block.linked)
        total[1] += len(_MARKS.findall(text))
        total[2] += 1
    ratio = {path: (chars / n) * (1 + marks / n) for path, (chars, marks, n) in totals.items()}
    order = list(totals)
    smooth = {
        path: (ratio[order[max(i - 1, 0)]] + 2 * ratio[path] + ratio[order[min(i + 1, len(order) - 1)]]) / 4
        for i, path in enumerate(order)
    }
    fused = {path: (ratio[path] * smooth[path]) ** 0.5 for path in order}
    threshold = 0.2 * max(fused.values())
    chosen = [block for block, _ in found if fused[block.path] >= threshold]
    around = set(chosen[0].nodes[:-1] or chosen[0].nodes).intersection(*(block.nodes for block in chosen))
    # Elements are numbered as they open, so the innermost one comes last.  A marked main part is never cut.
    main = [n for t, n in zip(chosen[0].path, chosen[0].nodes, strict=True) if t == "main" and n in around]
    article = max(main or around, default=None)
    kept = []
    for i, (block, text) in enumerate(found):
        menu = not main and totals[block.path][0] == 0 and 2 * block.linked >= len(text)
        if (article is None or article in block.nodes) and not menu:
            kept.append(i)
    return _with_headline(found, kept)


def extract_main_text(pages: DataFrame, source: str = "html", into: str = "text") -> DataFrame:
    """Adds the main text of each whole page; null and empty pages, and pages without text, give an empty one.

    All other columns stay; one already named ``into`` is replaced.
    """
    return add_column(pages, source, into, T.StringType(), lambda: main_text, "")
