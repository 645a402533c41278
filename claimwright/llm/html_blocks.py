"""Parse a web page into DOM leaf blocks: the runs of text between block-level tags."""

import re
from collections import Counter
from collections.abc import Container, Iterator, Sequence
from dataclasses import dataclass
from html import unescape
from itertools import accumulate, pairwise

# HTML tags grouped by their role in a page.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg".split()
)
_GROUPING_TAGS = frozenset(
    "blockquote dd dl figure li ol table tbody tfoot thead tr ul".split()
)
_OTHER_BLOCK_TAGS = frozenset(
    "address caption center details div dt fieldset figcaption p pre summary td th".split()
)
LANDMARK_TAGS = _BOILERPLATE_TAGS | {"article", "main", "section"}
_WRAPPER_TAGS = frozenset("article div form section table td".split())
_BLOCK_TAGS = HEADING_TAGS | LANDMARK_TAGS | _GROUPING_TAGS | _OTHER_BLOCK_TAGS
_VOID_TAGS = frozenset(
    "area base col embed img input link meta source track wbr".split()
)
_PAGE_TAGS = frozenset("body head html".split())
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords that identify page sections in class, id and role attributes.
_BOILERPLATE_KEYWORDS = frozenset("""
    ad ads advert advertisement banner promo sponsor sponsored
    breadcrumb breadcrumbs menu nav navbar navigation pagination toolbar topbar
    complementary contentinfo foot footer header masthead related side sidebar widget
    alert consent cookie cookies dialog modal notice popup
    login newsletter search share signup social subscribe
    comment comments replies reply
    """.split())
_ARTICLE_KEYWORDS = frozenset("article articlebody entry post story".split())
_MAIN_KEYWORDS = frozenset("content main".split())

UNMARKED, IN_MAIN, IN_ARTICLE = range(3)

# Minimum prose next to a headline to count as an article rather than a site tagline or a byline.
_MIN_ARTICLE_CHARS = 200

# Every alternative can also terminate at the end of the input, so unclosed markup causes no backtracking.
_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z) | [!?][^>]*+>?
        | (script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
        | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# A class such as "has-sidebar" or "tag-social" describes an element's contents, not the element itself.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
# Eight digits already exceed the Unicode range, and Python rejects integer strings with thousands of digits.
_NUMERIC_CHARREF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_KEYWORD_PATTERN = re.compile("[a-z]+")


@dataclass(slots=True, eq=False)
class Element:
    """A DOM element and the context inherited from its ancestors.

    ``container`` is the ID (``number``) of the ancestor that groups it with its siblings. ``furniture`` is the
    outermost enclosing boilerplate element (menu, ad, form, etc.), which may be the element itself. The element
    spans the page's blocks from ``start`` to ``end`` (exclusive).
    """

    tag: str
    names: set[str]
    parent: "Element | None"
    number: int
    container: int
    ancestry: frozenset[str]
    landmark: int
    furniture: "Element | None"
    start: int = 0
    end: int = 0

    def upwards(self) -> Iterator["Element"]:
        """Yield this element, then its ancestors."""
        element = self
        while element:
            yield element
            element = element.parent


@dataclass(slots=True)
class TextBlock:
    """A run of text with its enclosing element and link density."""

    text: str
    element: Element
    link_share: float

    @property
    def prose(self) -> int:
        """The number of characters outside links and headings."""
        return (
            0
            if self.element.tag in HEADING_TAGS
            else round(len(self.text) * (1 - self.link_share))
        )

    @property
    def container(self) -> int:
        """The ID of the element containing this block and its siblings, including for bare text between elements."""
        element = self.element
        is_bare_text = (
            element.end - element.start > 1 and element.tag not in _GROUPING_TAGS
        )
        return element.number if is_bare_text else element.container


def _extract_attribute_keywords(attributes: str) -> set[str]:
    """Return the keywords in an element's class, id, role and itemprop, plus "hidden" if it is not displayed."""
    keywords = set()
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes.lower()):
        if name in ("class", "id", "role", "itemprop"):
            keywords.update(
                word
                for word in _KEYWORD_PATTERN.findall(
                    _MODIFIER_CLASS_PATTERN.sub("", value)
                )
                if word != "hidden"
            )
        elif (
            name == "hidden"
            or name == "style"
            and "display:none" in value.replace(" ", "")
        ):
            keywords.add("hidden")
    return keywords


def _get_boilerplate_ancestor(tag: str, ancestor: Element | None) -> Element | None:
    """Return the boilerplate ancestor that an element inherits, if any.

    Wrappers around ``<main>`` are only layout, and an ``<h1>`` in an article's header belongs to the article,
    so neither element inherits one.
    """
    is_article_title = (
        tag == "h1"
        and ancestor
        and "header" in ancestor.names
        and ancestor.parent.landmark == IN_ARTICLE
    )
    return None if tag == "main" or is_article_title else ancestor


class _ParserState:
    """Tracks the open elements and the current text block while parsing a page.

    ``wrapper_ids`` identifies elements that are exempt from boilerplate detection by tag or attribute.
    """

    def __init__(self, wrapper_ids: Container[int] = ()):
        self._blocks: list[TextBlock] = []
        self._frames = wrapper_ids
        self._stack = [Element("body", set(), None, 0, 0, frozenset(), UNMARKED, None)]
        self._open: Counter[str] = Counter()
        self._elements = 0
        self._link_depth = 0
        self._parts: list[str] = []
        self._linked = 0

    def read(self, html: str) -> list[TextBlock]:
        parts = [*_MARKUP_PATTERN.split(html), None, None, None, None]
        for text, closing_slash, tag, attributes in zip(
            parts[::5], parts[2::5], parts[3::5], parts[4::5]
        ):
            if text:
                self._text(text)
            if closing_slash:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
        self._end_block()
        while self._stack:
            self._pop()
        return self._blocks

    def _text(self, raw: str) -> None:
        self._parts.append(
            unescape(_NUMERIC_CHARREF_PATTERN.sub(r"&#\1", raw)) if "&" in raw else raw
        )
        if self._link_depth:
            self._linked += len(self._parts[-1].strip())

    def _end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self._blocks.append(
                    TextBlock(text, self._stack[-1], min(self._linked / len(text), 1.0))
                )
            self._parts, self._linked = [], 0

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._parts.append(" ")
        elif tag == "hr" or tag == "svg" and attributes.endswith("/"):
            self._end_block()
        elif tag not in _VOID_TAGS and tag not in _PAGE_TAGS:
            # Ignore attributes inside <pre>, where classes such as "comment" are for syntax highlighting.
            keywords = (
                _extract_attribute_keywords(attributes)
                if attributes and not self._open["pre"]
                else set()
            )
            is_boilerplate = (
                tag in _BOILERPLATE_TAGS
                or "hidden" in keywords
                or not _BOILERPLATE_KEYWORDS.isdisjoint(keywords)
            )
            if is_boilerplate or tag in _BLOCK_TAGS:
                self._push(tag, keywords | {tag}, is_boilerplate)
            if tag == "a":
                self._link_depth = len(self._stack)

    def _end_tag(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        if self._open.get(tag):
            self._end_block()
            while self._pop() != tag:
                pass
        elif tag in ("p", "br"):
            self._end_block()

    def _push(self, tag: str, keywords: set[str], is_boilerplate: bool) -> None:
        self._end_block()
        while tag in _BLOCK_TAGS and (
            self._stack[-1].tag == "p"
            or self._stack[-1].tag in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self._pop()
        parent = self._stack[-1]
        container = parent.container if parent.tag in _GROUPING_TAGS else parent.number
        ancestry = parent.ancestry | {tag} if tag in _BLOCK_TAGS else parent.ancestry
        landmark = (
            IN_ARTICLE
            if keywords & _ARTICLE_KEYWORDS
            else IN_MAIN if keywords & _MAIN_KEYWORDS else UNMARKED
        )
        landmark = max(landmark, parent.landmark)
        boilerplate_ancestor = _get_boilerplate_ancestor(tag, parent.furniture)
        self._elements += 1
        element = Element(
            tag,
            keywords,
            parent,
            self._elements,
            container,
            ancestry,
            landmark,
            boilerplate_ancestor,
        )
        element.start = len(self._blocks)
        if (
            is_boilerplate
            and not boilerplate_ancestor
            and tag != "main"
            and element.number not in self._frames
        ):
            element.furniture = element
        self._open[tag] += 1
        self._stack.append(element)

    def _pop(self) -> str:
        element = self._stack.pop()
        element.end = len(self._blocks)
        self._open[element.tag] -= 1
        if len(self._stack) < self._link_depth:
            self._link_depth = 0
        return element.tag


def find_article_element(blocks: Sequence[TextBlock]) -> Element | None:
    """Find the innermost element with an ``<h1>`` and enough prose; if several qualify, the one with the most prose."""
    cumulative_prose = [0, *accumulate(block.prose for block in blocks)]

    def count_prose_chars(element: Element) -> int:
        return cumulative_prose[element.end] - cumulative_prose[element.start]

    visited, candidates = set(), []
    for headline in (block.element for block in blocks if block.element.tag == "h1"):
        for element in headline.upwards():
            if element in visited:
                break
            visited.add(element)
            if count_prose_chars(element) >= min(
                cumulative_prose[-1], _MIN_ARTICLE_CHARS
            ):
                candidates.append(element)
                break
    candidates.sort(key=lambda element: element.number)
    innermost = [
        element
        for element, next_element in pairwise(candidates)
        if next_element.start >= element.end
    ]
    return max([*innermost, *candidates[-1:]], key=count_prose_chars, default=None)


def parse_text_blocks(html: str | None) -> list[TextBlock]:
    """Parse a page into ordered text blocks, decoding character references and collapsing whitespace.

    Accepts any string. Scripts, styles, comments and the title are excluded. Unclosed elements end with their
    parents, and unmatched end tags are ignored. A form or other wrapper around the article is not treated as
    boilerplate, even with a name such as "sidebar-right".
    """
    blocks = _ParserState().read(html or "")
    article = find_article_element(blocks)
    if article and article.furniture:
        return _ParserState(
            {
                element.number
                for element in article.upwards()
                if element.tag in _WRAPPER_TAGS
            }
        ).read(html)
    return blocks
