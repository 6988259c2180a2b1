"""A lenient, linear-time HTML parser that builds a tree of element and text nodes."""

import html
import re
from collections import defaultdict
from dataclasses import dataclass, field

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Block-level tags, split into text blocks and the containers that hold them.
TEXT_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure hgroup legend li ol p pre summary table "
    "tbody tfoot th thead tr ul".split()
)
CONTAINER_TAGS = frozenset(
    "article aside body center details dialog div fieldset footer form header main menu nav "
    "section td".split()
)
BLOCK_TAGS = TEXT_BLOCK_TAGS | CONTAINER_TAGS

_LINE_BREAK_TAGS = BLOCK_TAGS | {"br", "hr"}
_VOID_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)

# Maps a start tag to (tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "li": (("li",), ("menu", "ol", "ul")),
    "tr": (("tr",), ("table",)),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
}

# Unterminated markup matches to the end of the input instead of failing, which avoids rescanning.
_MARKUP_PATTERN = re.compile(
    r"""
    <!-(?=-).*?(?:--!?>|\Z)
  | <(?:[!?]|/(?![a-z]))[^>]*+>?
  | <(script|style|title|textarea|iframe|noscript|noembed|noframes)(?=[\s>])[^>]*+(?<!/)
    .*?(?:</\1(?![^\s/>])[^>]*+>?|\Z)
  | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
    """,
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_LONG_NUMERIC_ENTITY_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Node:
    """An element node, or a text node if ``tag`` is empty.

    Nodes are numbered in document order, so a node's descendants are ``range(number + 1, end)``.
    Text nodes with the same ``block`` have no block boundary or line break between them.
    """

    number: int
    parent: int
    tag: str = ""
    attributes: str = ""
    text: str = ""
    block: int = 0
    end: int = field(init=False)

    def __post_init__(self):
        self.end = self.number + 1


def parse(page: str) -> list[Node]:
    """Return the body node and its descendants, skipping comments, scripts, styles and title."""
    builder = _TreeBuilder()
    leading_text, *tokens = _MARKUP_PATTERN.split(
        page.removeprefix("\N{BYTE ORDER MARK}")
    )
    builder.add_text(leading_text)
    for _, slash, tag, attributes, text in zip(*[iter(tokens)] * 5):
        if tag:
            builder.add_tag(tag.lower(), attributes, closing=bool(slash))
        if text:
            builder.add_text(text)
    return builder.finish()


class _TreeBuilder:
    def __init__(self):
        self._nodes = [Node(0, 0, "body")]
        self._open = self._nodes[:]
        self._open_by_tag: dict[str, list[int]] = defaultdict(lambda: [0])
        self._open_blocks = [0]
        self._block = 0

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_LONG_NUMERIC_ENTITY_PATTERN.sub(r"&#\1", text))
        self._nodes.append(
            Node(len(self._nodes), self._open[-1].number, "", "", text, self._block)
        )

    def add_tag(self, tag: str, attributes: str, closing: bool) -> None:
        self._block += tag in _LINE_BREAK_TAGS
        if tag in _VOID_TAGS:
            return
        if closing:
            self._end(tag)
        elif tag in BLOCK_TAGS or tag == "a" or not attributes.endswith("/"):
            self._start(tag, attributes)

    def finish(self) -> list[Node]:
        for node in self._open:
            node.end = len(self._nodes)
        return self._nodes

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._close(self._open_by_tag["p"][-1])
        if tag in _IMPLIED_END_TAGS:
            to_close, scope_boundary = map(self._innermost, _IMPLIED_END_TAGS[tag])
            if to_close > scope_boundary:
                self._close(to_close)
        node = Node(len(self._nodes), self._open[-1].number, tag, attributes)
        self._nodes.append(node)
        self._open.append(node)
        self._open_by_tag[tag].append(node.number)
        if tag in BLOCK_TAGS:
            self._open_blocks.append(node.number)

    def _end(self, tag: str) -> None:
        number = (
            self._innermost(HEADING_TAGS)
            if tag in HEADING_TAGS
            else self._open_by_tag[tag][-1]
        )
        # A misnested formatting end tag must not close blocks opened after its start tag.
        if (
            tag not in ("b", "em", "font", "i", "strong", "u")
            or number > self._open_blocks[-1]
        ):
            self._close(number)

    def _innermost(self, tags) -> int:
        return max((self._open_by_tag[tag][-1] for tag in tags), default=0)

    def _close(self, number: int) -> None:
        """Close the open element with this number and its open descendants; 0 is a no-op."""
        while number and self._open[-1].number >= number:
            node = self._open.pop()
            node.end = len(self._nodes)
            self._open_by_tag[node.tag].pop()
            if node.tag in BLOCK_TAGS:
                self._open_blocks.pop()
                self._block += 1
