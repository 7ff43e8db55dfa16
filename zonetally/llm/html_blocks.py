"""Split an HTML page into leaf text blocks, tolerating malformed markup."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# HTML elements, grouped by how they affect text flow.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav
    ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_RAW_TAGS = "script|style|title|textarea|noscript|iframe"
_INVISIBLE_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Tags, and keywords in class, id and role attributes, that indicate boilerplate or content.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert announcement aside banner breadcrumb
    breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies
    copyright disclaimer discussion feedback foot footer gdpr header legal login masthead menu modal
    nav navbar navigation newsletter notice pager pagination paywall popular popup promo rail
    recommended related replies reply responses share sharing side sidebar signup social sponsor
    sponsored subscribe toolbar topbar trending widget""".split()
)
CONTENT_TAGS = frozenset(["article", "main"])
CONTENT_WORDS = frozenset("article content entry main post story".split())
# Modifier classes like ``has-comments`` or ``tag-social`` do not indicate the element's role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<![\w-])(?:has|with|no|tag|category)[-_][\w-]*"
)

_MARKUP_PATTERN = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
        | ({_RAW_TAGS})(?=[\s/>]) .*? (?:</\1\s*>|\Z)
        | (/?)([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) >?
        | [!?/][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Python rejects integers with thousands of digits, and they are not valid code points anyway.
_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True, eq=False)
class Element:
    """A DOM node. ``number`` is its index; ``hint`` is 1 for content and -1 for boilerplate."""

    number: int
    tag: str
    parent: "Element | None"
    block: "Element | None" = None
    depth: int = 0
    hint: int = 0
    linked: bool = False
    unseen: bool = False


class Block(NamedTuple):
    """Text between block boundaries, with the innermost ``element`` that contains all of it."""

    text: str
    element: Element
    link_share: float


def parse(html: str | None) -> tuple[list[Element], list[Block]]:
    """Return a page's elements and its visible, non-empty blocks, both in document order.

    A single ``<br>`` counts as whitespace and two in a row end a block. Unclosed elements end with
    their parent or the page, and unmatched end tags are ignored. Runs in linear time.
    """
    parser = _PageParser()
    parts = _MARKUP_PATTERN.split(html or "")
    parser.add_text(parts[0])
    for closing_slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    parser.end_block()
    return parser.elements, parser.blocks


class _PageParser:
    def __init__(self):
        root = Element(0, "", None)
        root.block = self._current = root
        self.elements, self.blocks = [root], []
        self._open = defaultdict(list)
        self._texts = []
        self._linked = 0
        self._after_break = False
        self._holder = self._outermost = root

    def add_text(self, text: str) -> None:
        current = self._current
        if current.unseen:
            return
        if not text.isspace():
            self._holder = self._outermost = self._outermost if self._texts else current
            self._linked += current.linked * len(text)
            self._after_break = False
        elif not self._texts:
            return
        self._texts.append(
            unescape(_OVERSIZED_CHAR_REF_PATTERN.sub("\ufffd", text))
            if "&" in text
            else text
        )

    def end_block(self) -> None:
        if self._texts:
            if text := " ".join("".join(self._texts).split()):
                self.blocks.append(
                    Block(text, self._holder, min(self._linked / len(text), 1))
                )
            self._texts, self._linked = [], 0

    def open(self, tag: str, attributes: str) -> None:
        is_block = tag in BLOCK_TAGS
        if is_block:
            self.end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._current.block.tag, ()):
                self._leave(self._current.block)
        elif tag == "br":
            self.end_block() if self._after_break else self.add_text(" ")
            self._after_break = True
        if tag in _VOID_TAGS or tag == "svg" and attributes.endswith("/"):
            return
        parent = self._current
        element = Element(
            len(self.elements), tag, parent, parent.block, parent.depth + 1
        )
        element.hint = (tag in CONTENT_TAGS) - (tag in BOILERPLATE_TAGS)
        element.linked = parent.linked or tag == "a" and "href" in attributes.lower()
        element.unseen = parent.unseen or tag in _INVISIBLE_TAGS
        if is_block:
            element.block = element
        if attributes and tag not in ("a", "body", "html"):
            _read_attributes(element, attributes)
        self.elements.append(element)
        self._open[tag].append(element)
        self._current = element

    def close(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        open_elements = self._open[tag]
        if open_elements and (
            tag in BLOCK_TAGS or open_elements[-1].block is self._current.block
        ):
            self._leave(open_elements[-1])

    def _leave(self, element: Element) -> None:
        while self._current is not element.parent:
            self._open[self._current.tag].pop()
            self._current = self._current.parent
        if self._current.depth < self._outermost.depth:
            self._outermost = self._current


def _read_attributes(element: Element, attributes: str) -> None:
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role"):
            words = {
                word.lower()
                for word in _NAME_WORD_PATTERN.findall(
                    _MODIFIER_CLASS_PATTERN.sub("", value)
                )
            }
            if words & BOILERPLATE_WORDS:
                element.hint = -1
            elif words & CONTENT_WORDS:
                element.hint = element.hint or 1
        elif (
            name == "hidden"
            or name == "style"
            and "display:none" in value.replace(" ", "")
        ):
            element.unseen = True
