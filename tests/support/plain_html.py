"""Reference parser that builds an element tree from HTML exports using ``html.parser``."""

from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser


@dataclass
class Element:
    """An HTML element with its attributes, child elements and text nodes."""

    tag: str
    attributes: dict
    children: list = field(default_factory=list)

    def find(self, tag: str, css_class: str | None = None) -> list["Element"]:
        """Return all descendants matching ``tag`` and, if given, ``css_class``."""
        return [
            node
            for node in self._descendants()
            if isinstance(node, Element)
            and node.tag == tag
            and css_class in [None, *node.attributes.get("class", "").split()]
        ]

    def texts(self) -> list[str]:
        """Return the decoded text nodes in document order."""
        return [node for node in self._descendants() if isinstance(node, str)]

    def joined(self, separator: str) -> str:
        """Strip the text nodes and join the non-empty ones with ``separator``."""
        return separator.join(filter(None, map(str.strip, self.texts())))

    def _descendants(self) -> Iterator["Element | str"]:
        for child in self.children:
            yield child
            if isinstance(child, Element):
                yield from child._descendants()


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Element("document", {})]

    def handle_starttag(self, tag, attrs):
        element = Element(tag, dict(attrs))
        self.open[-1].children.append(element)
        if tag not in ("br", "meta"):
            self.open.append(element)

    def handle_endtag(self, tag):
        if self.open[-1].tag == tag:
            self.open.pop()

    def handle_data(self, data):
        self.open[-1].children.append(data)


def parse_records(files: list[dict]) -> Iterator[tuple[int, int, Element]]:
    """Yield ``(file_id, account_id, element)`` for each record in the files."""
    for file in files:
        builder = _TreeBuilder()
        builder.feed(file["content"])
        builder.close()
        for record in builder.open[0].find("div", "outer-cell"):
            yield file["file_id"], file["account_id"], record
