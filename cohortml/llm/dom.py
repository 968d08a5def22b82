"""Parse possibly malformed HTML into a tree of block elements with text blocks as leaves."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

TEXT = "#text"
ROOT = "#root"

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTROL_TAGS = frozenset("button input label select textarea".split())

# Elements that start a new text block. Custom elements (names with a hyphen) also start one.
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body button caption center dd details dialog div dl dt
    fieldset figcaption figure footer form header hgroup label legend li main menu nav ol option p
    pre search section select summary table tbody td tfoot th thead tr ul""".split()
)
_BREAK_TAGS = frozenset({"br", "hr"})

# End-tag patterns for elements whose content is not rendered as text.
_NON_RENDERED_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in "iframe noframes noscript script style svg template textarea title".split()
}

# Open elements that each start tag implicitly closes, in addition to paragraphs and headings.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}

_MARKUP_PATTERN = re.compile(
    r"""<(?: (/?)([a-zA-Z][^\s/>]*+) ((?:[^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')?+)*+) >?
           | !--(?:-?>|.*?(?:-->|\Z))
           | [!?/][^>]*+>? )""",
    re.VERBOSE | re.DOTALL,
)

# Decimal references outside the Unicode range decode to U+FFFD and may be too long for ``int``.
_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")


@dataclass(slots=True)
class Node:
    """An element, or a text block with the attributes of its leading inline element."""

    tag: str
    parent: int
    attributes: str = ""
    text: str = ""
    link_chars: int = 0
    controls: int = 0


@dataclass
class Page:
    """A parsed page: its nodes in document order (parents first) and its ``<title>`` text."""

    nodes: list[Node] = field(default_factory=lambda: [Node(ROOT, -1)])
    title: str = ""


def parse(source: str | None) -> Page:
    """Parse a page in a single pass, without recursion. ``None`` yields an empty page."""
    source = source or ""
    builder = _PageBuilder()
    position = 0
    while markup := _MARKUP_PATTERN.search(source, position):
        if markup.start() > position:
            builder.add_text(source[position : markup.start()])
        position = markup.end()
        closing_slash, tag, attributes = markup.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if closing_slash:
            builder.close(tag)
            continue
        builder.open(tag, attributes)
        if tag in _NON_RENDERED_END_PATTERNS and not (
            tag == "svg" and attributes.endswith("/")
        ):
            end_match = _NON_RENDERED_END_PATTERNS[tag].search(source, position)
            if tag == "title":
                builder.page.title = normalize_text(
                    source[position : end_match.start()]
                )
            position = end_match.end()
    builder.add_text(source[position:])
    builder.end_block()
    return builder.page


def normalize_text(raw: str) -> str:
    """Decode character references, collapse whitespace to single spaces, and trim."""
    if "&" in raw:
        raw = html.unescape(_OVERSIZED_CHAR_REF_PATTERN.sub("�", raw))
    return " ".join(raw.split())


class _PageBuilder:
    def __init__(self):
        self.page = Page()
        self._open = [0]
        self._open_tags = Counter()
        self._in_link = False
        self._texts = []
        self._link_chars = 0
        self._inline_attributes = ""

    def add_text(self, text: str) -> None:
        if self._texts or not text.isspace():
            self._texts.append(text)
            if self._in_link:
                self._link_chars += len(text.strip())

    def open(self, tag: str, attributes: str) -> None:
        nodes = self.page.nodes
        if tag in CONTROL_TAGS:
            nodes[self._open[-1]].controls += 1
        if tag in BLOCK_TAGS or "-" in tag:
            self.end_block()
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while (
                (top := nodes[self._open[-1]].tag) == "p"
                or top in HEADING_TAGS
                or top in tags_to_close
            ):
                self._pop()
            nodes.append(Node(tag, self._open[-1], attributes))
            self._open.append(len(nodes) - 1)
            self._open_tags[tag] += 1
        elif tag in _BREAK_TAGS:
            self.end_block()
        else:
            self._in_link |= tag == "a" and "href" in attributes.lower()
            if not self._texts:
                self._inline_attributes = self._inline_attributes or attributes

    def close(self, tag: str) -> None:
        if tag in BLOCK_TAGS or "-" in tag:
            self.end_block()
            self._in_link = False
            if self._open_tags[tag]:
                while self._pop() != tag:
                    pass
            return
        self._in_link &= tag != "a"
        if not self._texts:
            self._inline_attributes = ""

    def end_block(self) -> None:
        if self._texts and (text := normalize_text("".join(self._texts))):
            link_chars = min(self._link_chars, len(text))
            self.page.nodes.append(
                Node(TEXT, self._open[-1], self._inline_attributes, text, link_chars)
            )
        self._texts, self._link_chars, self._inline_attributes = [], 0, ""

    def _pop(self) -> str:
        tag = self.page.nodes[self._open.pop()].tag
        self._open_tags[tag] -= 1
        return tag
