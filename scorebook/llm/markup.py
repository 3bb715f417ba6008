"""Parse HTML, including malformed markup, into text lines linked to their enclosing elements."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p li dt dd blockquote pre td th caption figcaption".split()
)

# Elements that start a new line.
_BLOCK_TAGS = PROSE_TAGS | frozenset(
    "address article aside body br center details dialog div dl fieldset figure footer form header hgroup hr html "
    "legend main menu nav ol section summary table tbody tfoot thead tr ul".split()
)
# Elements whose class, id or role describes their function. On headings and inline elements, these describe the topic.
_NAME_CHECKED_TAGS = _BLOCK_TAGS - HEADING_TAGS - {"html", "body", "main"}
# Elements that have no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed head hr img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags, and words in a class, id or role, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form label menu nav object select svg template video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# Words in a class, id or role that only describe a block's layout or position.
_LAYOUT_WORDS = frozenset(
    "area article bar block bottom box buttons container form inline item left links list main page panel post posts "
    "reader right section site slot top unit user wrap wrapper".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)(?=[\s/>])(?![^>]*/>).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>=]++|=)*+)>?
           | [!?/][^>]*>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(eq=False)
class Element:
    """An HTML element. A block element spans the lines from ``first_line`` to ``last_line`` (exclusive).

    ``is_furniture`` marks boilerplate, identified by its tag or by an unambiguous class, id or role such as
    ``share-buttons``. An ambiguous name such as ``share-price`` only sets ``is_suspect``.
    """

    tag: str
    classes: str = ""
    is_furniture: bool = False
    is_suspect: bool = False
    parent: Element | None = field(default=None, repr=False)
    first_line: int = 0
    last_line: int = 0

    @property
    def lines(self) -> range:
        return range(self.first_line, self.last_line)


@dataclass
class Line:
    text: str
    block: Element
    unlinked_chars: int


def _parse_element(tag: str, attribute_text: str) -> Element:
    attributes = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attribute_text)
    }
    names = (
        " ".join(attributes.get(name, "") for name in ("class", "id", "role")).split()
        if tag in _NAME_CHECKED_TAGS
        else []
    )
    word_sets = [
        {word.lower() for word in _NAME_PART_PATTERN.findall(name)} - _LAYOUT_WORDS
        for name in names
    ]
    boilerplate_matches = [words for words in word_sets if words & _BOILERPLATE_WORDS]
    has_boilerplate_name = any(
        words <= _BOILERPLATE_WORDS for words in boilerplate_matches
    )
    is_hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )
    return Element(
        tag,
        attributes.get("class", ""),
        tag in _BOILERPLATE_TAGS or has_boilerplate_name or is_hidden,
        bool(boilerplate_matches),
    )


class Outline:
    """Parses a page into its visible text ``lines`` and its ``blocks``, listed in pre-order (parents first).

    Character references are decoded and whitespace within a line is collapsed. Text from scripts, styles, comments
    and inline boilerplate, such as buttons, is dropped.
    """

    def __init__(self, html: str):
        self.lines: list[Line] = []
        self.blocks = [Element("")]
        self._block = self.blocks[0]
        self._open = []
        self._open_tags = Counter()
        self._words = []
        self._unlinked_chars = 0
        self._muted = 0
        position = 0
        for match in _MARKUP_PATTERN.finditer(html):
            self._add_text(html[position : match.start()])
            position = match.end()
            _, is_end_tag, tag, attribute_text = match.groups()
            if tag and is_end_tag:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attribute_text)
        self._add_text(html[position:])
        while self._open:
            self._close()
        self._end_line()
        self._block.last_line = len(self.lines)

    def _add_text(self, text: str) -> None:
        if text and not self._muted:
            self._words.append(unescape(text))
            self._unlinked_chars += 0 if self._open_tags["a"] else len(text.strip())

    def _end_line(self) -> None:
        if text := " ".join("".join(self._words).split()):
            self.lines.append(Line(text, self._block, self._unlinked_chars))
        self._words, self._unlinked_chars = [], 0

    def _start(self, tag: str, attribute_text: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            while self._block.tag == "p" or self._block.tag in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._close()
        if tag in _VOID_TAGS or (
            attribute_text.endswith("/") and tag not in _BLOCK_TAGS and tag != "a"
        ):
            return
        element = _parse_element(tag, attribute_text)
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag in _BLOCK_TAGS:
            element.parent, element.first_line, self._block = (
                self._block,
                len(self.lines),
                element,
            )
            self.blocks.append(element)
        else:
            self._muted += element.is_furniture

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
        target_depth = self._open_tags[tag] - 1
        while self._open_tags[tag] > target_depth >= 0:
            self._close()

    def _close(self) -> None:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if element is self._block:
            self._end_line()
            element.last_line, self._block = len(self.lines), element.parent
        else:
            self._muted -= element.is_furniture
