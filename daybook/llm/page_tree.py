"""Fault-tolerant, linear-time HTML parser that extracts block elements and their text."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

from xxhash import xxh64_intdigest

BLOCK_TAGS = frozenset(
    """address article aside audio blockquote button canvas caption center dd details dialog div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup label legend li main menu nav
    object ol p pre section select summary svg table tbody td template tfoot th thead tr ul video""".split()
)
PARAGRAPH_TAGS = frozenset("p h1 h2 h3 h4 h5 h6".split())

# Raw text elements: their content is neither parsed as markup nor rendered as page text.
RAW_TAGS = "iframe noembed noframes noscript script style textarea title".split()

# Maps a start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Boilerplate is identified by an element's tag, or by a word in its class, id or role.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav object select svg template video".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related replies share sharing sidebar social sponsor sponsored subscribe""".split()
)

ROOT = 0

# Matches a start or end tag with its attributes, a comment, or a declaration.
_TAG = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)",
    re.DOTALL,
)
_RAW_END_TAGS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in RAW_TAGS
}
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S++)))?"""
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Element:
    """A block element. Elements with the same path of tags and classes share a ``node`` id across pages.

    ``is_prose`` is true for ``<article>`` and ``<main>`` elements and for the plain paragraphs, headings
    and lists directly inside them.
    """

    __slots__ = (
        "tag",
        "parent",
        "node",
        "children",
        "furniture",
        "suspect",
        "in_article",
        "is_prose",
    )

    def __init__(self, tag: str, attributes: str, parent: "Element | None"):
        self.tag = tag
        self.parent = parent
        self.children = []
        if parent is None:
            self.node, self.suspect = ROOT, 0
            self.furniture = self.in_article = self.is_prose = False
            return
        words, is_hidden = _parse_attributes(attributes) if attributes else ((), False)
        self.node = node_id(parent.node, " ".join([tag, *words]))
        self.furniture = parent.furniture or is_hidden or tag in BOILERPLATE_TAGS
        is_page_header = not parent.in_article and (
            tag == "header" or "header" in words
        )
        # Weak boilerplate signals are only counted along the path, because some sites wrap the whole
        # page in a form or a "with-sidebar" container.
        has_weak_signal = (
            is_page_header or tag == "form" or not BOILERPLATE_WORDS.isdisjoint(words)
        )
        self.suspect = parent.suspect + has_weak_signal
        is_article = tag in ("article", "main")
        self.in_article = parent.in_article or is_article
        self.is_prose = is_article or (parent.is_prose and not words and tag != "div")
        parent.children.append(self.node)


class TextBlock(NamedTuple):
    """Contiguous text directly inside one element, with the number of its characters that are link text."""

    element: Element
    text: str
    link_characters: int


def node_id(parent_id: int, style: str) -> int:
    """Hash a style tree node's style and parent id into a non-negative node id."""
    return xxh64_intdigest(style.encode(), parent_id) >> 1


def parse_page(html: str) -> tuple[list[Element], list[TextBlock]]:
    """Parse HTML into block elements (parents first) and non-empty text blocks in document order."""
    parser = _PageParser()
    position = 0
    while match := _TAG.search(html, position):
        if match.start() > position:
            parser.text(html[position : match.start()])
        position = match.end()
        closing_slash, tag, attributes = match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if closing_slash:
            parser.end(tag)
        elif tag in _RAW_END_TAGS and not attributes.endswith("/"):
            position = _RAW_END_TAGS[tag].search(html, position).end()
        else:
            parser.start(tag, attributes)
    parser.text(html[position:])
    parser.end_block()
    return parser.elements, parser.blocks


class _PageParser:
    """Builds the element tree. Inline text joins its enclosing block, so inline tags may be left unclosed."""

    def __init__(self):
        self.current = Element("", "", None)
        self.elements, self.blocks = [self.current], []
        self.open_tags = Counter()
        self.pieces = []
        self.in_link = False
        self.link_characters = 0

    def text(self, raw_text: str) -> None:
        self.pieces.append(unescape(raw_text))
        if self.in_link:
            self.link_characters += len(self.pieces[-1].strip())

    def start(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self.in_link = "href" in attributes.lower()
        elif tag in ("br", "hr"):
            self.end_block()
        elif tag in BLOCK_TAGS and not (tag == "svg" and attributes.endswith("/")):
            self.end_block()
            while (
                self.current.tag in PARAGRAPH_TAGS
                or self.current.tag in IMPLIED_END_TAGS.get(tag, ())
            ):
                self._close()
            self.current = Element(tag, attributes, self.current)
            self.elements.append(self.current)
            self.open_tags[tag] += 1

    def end(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        elif tag in BLOCK_TAGS:
            self.end_block()
            while self.open_tags[tag] and self._close() != tag:
                continue

    def end_block(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                self.blocks.append(
                    TextBlock(self.current, text, min(self.link_characters, len(text)))
                )
            self.pieces, self.link_characters = [], 0

    def _close(self) -> str:
        tag, self.current, self.in_link = self.current.tag, self.current.parent, False
        self.open_tags[tag] -= 1
        return tag


def _parse_attributes(attributes: str) -> tuple[list[str], bool]:
    """Return the words in an element's class, id and role (ignoring digits), and whether it is hidden."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    is_hidden = "hidden" in values or bool(
        _HIDDEN_STYLE.search(values.get("style", ""))
    )
    return sorted({word.lower() for word in _NAME_WORD.findall(names)}), is_hidden
