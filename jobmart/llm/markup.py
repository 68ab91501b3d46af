"""Single-pass HTML parser that extracts elements and text blocks and tolerates malformed markup."""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# HTML tag categories: paragraph-level text, block containers, void elements and raw text elements.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address caption dd dt figcaption legend li p pre summary td th".split()
)
CONTAINER_TAGS = frozenset(
    "article aside blockquote body center details dialog div dl fieldset figure footer form header hgroup hr html "
    "main menu nav ol section table tbody tfoot thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()

# Inline formatting elements. A misnested end tag for one of these does not close blocks opened inside it.
_FORMATTING_TAGS = frozenset("b big em font i s small strike strong tt u".split())

# Start tag -> (open tags it implicitly closes, scope boundary tags that stop the search for them).
_IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "li": (("li",), ("menu", "ol", "ul")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

_BLOCK_TAGS = PARAGRAPH_TAGS | CONTAINER_TAGS
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for name in _RAW_TEXT_TAGS
}
_MARKUP = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) >?
           | !-- (?: -?> | .*? (?: --!?> | \Z ) )
           | [!?/] [^>]*+ >? )""",
    re.DOTALL | re.VERBOSE,
)
_LONG_NUMERIC_ENTITY = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element with its raw, unparsed attribute string."""

    tag: str
    attributes: str
    parent: "Element | None"


class Block(NamedTuple):
    """Text between block-level tags, stored as the nearest enclosing block element and (element, text) runs."""

    owner: Element
    runs: list[tuple[Element, str]]


class Page:
    """A parsed page with `elements` in start tag order under a synthetic root, and `blocks` in document order."""

    def __init__(self, html: str) -> None:
        root = Element("html", "", None)
        self.elements, self.blocks = [root], []
        self._open = [root]
        self._owners = [root]
        self._runs = []
        self._depths: dict[str, list[int]] = defaultdict(list)
        position = 0
        while match := _MARKUP.search(html, position):
            if match.start() > position:
                self._text(html[position : match.start()])
            position = match.end()
            is_end_tag, tag, attributes = match.groups("")
            if is_end_tag:
                self._end(tag.lower())
            elif raw_end_pattern := _RAW_TEXT_END_PATTERNS.get(tag.lower()):
                if not attributes.endswith("/"):
                    position = raw_end_pattern.search(html, position).end()
            elif tag:
                self._start(tag.lower(), attributes)
        self._text(html[position:])
        self._end_block()

    def _text(self, text: str) -> None:
        if "&" in text:
            # Truncate numeric entities to avoid Python's int conversion limit; eight digits already exceed Unicode.
            text = unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", text))
        self._runs.append((self._open[-1], text))

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            self._close(("p",))
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag == "br":
            self._text(" ")
        if tag in _VOID_TAGS or (
            tag not in _BLOCK_TAGS and tag != "a" and attributes.endswith("/")
        ):
            return
        element = Element(tag, attributes, self._open[-1])
        self.elements.append(element)
        self._depths[tag].append(len(self._open))
        self._open.append(element)
        if tag in _BLOCK_TAGS:
            self._owners.append(element)

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        self._close(
            HEADING_TAGS if tag in HEADING_TAGS else (tag,),
            (self._owners[-1].tag,) if tag in _FORMATTING_TAGS else (),
        )

    def _close(self, tags: Iterable[str], boundary_tags: Iterable[str] = ()) -> None:
        """Close the innermost open element in `tags` and its descendants, without crossing `boundary_tags`."""
        depth = self._innermost(tags)
        if depth and depth > self._innermost(boundary_tags):
            while len(self._open) > depth:
                if self._open[-1] is self._owners[-1]:
                    self._end_block()
                    self._owners.pop()
                self._depths[self._open.pop().tag].pop()

    def _innermost(self, tags: Iterable[str]) -> int:
        depth = 0
        for tag in tags:
            if depths := self._depths.get(tag):
                depth = max(depth, depths[-1])
        return depth

    def _end_block(self) -> None:
        if self._runs:
            self.blocks.append(Block(self._owners[-1], self._runs))
            self._runs = []
