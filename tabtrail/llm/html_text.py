"""Extract the main text of web pages using composite text density.

Based on Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (2011). Body text has
many characters per tag and few links, and its container is the element with the highest sum of
child densities. The minimum density on the path from the body to that container sets the threshold
for subtrees inside and adjacent to it. Tags such as ``article`` are used as hints.
"""

import math
from collections.abc import Callable, Collection, Iterator
from itertools import accumulate, groupby
from operator import attrgetter

from pyspark.sql import DataFrame

from tabtrail.llm.batches import apply_to_texts, make_slice_function
from tabtrail.llm.corpus import to_valid_text, with_fields
from tabtrail.llm.html_furniture import ElementRole, classify_element
from tabtrail.llm.html_tree import (
    BLOCK_TAGS,
    CONTAINER_TAGS,
    HEADING_TAGS,
    TEXT_BLOCK_TAGS,
    Node,
    parse,
)

# Fraction of a node's density sum that a similar sibling needs to count as part of the article.
_CONTINUATION_RATIO = 0.25

# Density grows with size, so a subtree needs only this fraction of the minimum density on the path.
_PATH_RATIO = 0.25

# Density sum multiplier for containers inside an ``article`` or ``main`` element.
_DECLARED_WEIGHT = 2


def with_main_text(pages: DataFrame) -> DataFrame:
    """Extract the article from each page's ``html`` into a ``text`` column, one block per line.

    Character references are decoded, whitespace within a block collapses to one space, and a line
    break ends a block. Menus, page headers, footers, sidebars, notices, ads, forms, scripts, styles
    and reader comments are removed. The text is empty for null HTML and for pages that contain only
    boilerplate. Malformed, truncated and arbitrarily nested markup is supported. If containers tie
    on density, the first is used.
    """
    extract_fn = make_slice_function(lambda page: (extract_main_text(page),))
    return with_fields(
        pages, apply_to_texts(to_valid_text("html"), "text string", lambda: extract_fn)
    )


def extract_main_text(page: str) -> str:
    """Extract the main text of a single HTML page. See :func:`with_main_text`."""
    blocks = groupby(DensityTree(parse(page)).article(), attrgetter("block"))
    lines = (
        " ".join("".join(node.text for node in text_nodes).split())
        for _, text_nodes in blocks
    )
    return "\n".join(filter(None, lines))


def composite_density(
    chars: int, tags: int, link_chars: int, link_tags: int, page_link_ratio: float
) -> float:
    """Compute characters per tag, penalized by the fraction of characters inside links.

    Returns 0 if there is no text. Other zero counts are treated as one.
    """
    if not chars:
        return 0.0
    non_link_chars = chars - link_chars or 1
    tags = tags or 1
    link_chars = link_chars or 1
    link_tags = link_tags or 1
    base = math.log(
        chars / non_link_chars * link_chars + page_link_ratio * chars + math.e
    )
    return chars / tags * math.log(chars / link_chars * tags / link_tags, base)


class DensityTree:
    """A DOM tree with explicit boilerplate removed and per-node ``density`` and ``density_sum``."""

    def __init__(self, nodes: list[Node]):
        self._nodes = nodes
        self._own_chars = [len(node.text.strip()) for node in nodes]
        self._has_headline = _build_contains_tag_predicate(nodes, {"h1"})
        self._has_heading = _build_contains_tag_predicate(nodes, HEADING_TAGS)
        self._has_paragraph = _build_contains_tag_predicate(nodes, {"p"})
        self._has_blocks = _build_contains_tag_predicate(nodes, TEXT_BLOCK_TAGS)
        self._has_main = _build_contains_tag_predicate(nodes, {"main"})
        self._declared: set[Node] = set()
        self._doubtful: set[Node] = set()
        self._visible = list(self._outside_furniture())
        self._children: dict[int, list[Node]] = {
            node.number: [] for node in self._visible
        }
        for node in self._visible[1:]:
            self._children[node.parent].append(node)
        self._measure()

    def article(self) -> Iterator[Node]:
        """Yield the text nodes of the densest container and its continuations in document order."""
        containers = (node for node in self._visible if node.tag in CONTAINER_TAGS)
        path = [max(containers, key=self._weighted_sum)]
        while path[-1].number:
            path.append(self._nodes[path[-1].parent])
        min_density = min(self.density[node.number] for node in path)

        path_nodes, block_end = set(path), 0
        stack = sorted(
            self._parts(path, min_density), key=attrgetter("number"), reverse=True
        )
        while stack:
            node = stack.pop()
            if not node.tag:
                yield node
            elif node in path_nodes or not self._is_noise(
                node, min_density, node.number < block_end
            ):
                stack.extend(reversed(self._children[node.number]))
                if node.tag in TEXT_BLOCK_TAGS and node not in path_nodes:
                    block_end = max(block_end, node.end)

    def _outside_furniture(self) -> Iterator[Node]:
        nodes = self._nodes
        char_offsets = [0, *accumulate(self._own_chars)]
        index = article_end = code_end = 0
        while index < len(nodes):
            node = nodes[index]
            # Don't classify elements inside code, where names like "comment" are syntax highlighting.
            if node.tag and index >= code_end:
                has_most_text = (
                    2 * (char_offsets[node.end] - char_offsets[index])
                    > char_offsets[-1]
                )
                if self._is_furniture(node, index < article_end, has_most_text):
                    index = node.end
                    continue
                if node.tag in ("article", "main"):
                    article_end = max(article_end, node.end)
                elif node.tag in ("code", "pre"):
                    code_end = node.end
                if index < article_end:
                    self._declared.add(node)
            yield node
            index += 1

    def _is_furniture(self, node: Node, in_article: bool, has_most_text: bool) -> bool:
        """Check for boilerplate. Ambiguous names are ignored inline and defer to density on prose."""
        is_article_with_headline = (
            has_most_text or node.tag == "article"
        ) and self._has_headline(node)
        role = classify_element(
            node, in_article, is_article_with_headline or self._has_main(node)
        )
        if role is ElementRole.DOUBTFUL and node.tag in BLOCK_TAGS:
            self._doubtful.add(node)
            is_likely_content = (
                in_article or node.tag == "section" or self._has_heading(node)
            )
            return not (is_likely_content and self._has_blocks(node))
        return role is ElementRole.FURNITURE

    def _measure(self) -> None:
        num_nodes = len(self._nodes)
        chars = self._own_chars[:]
        tags = [0] * num_nodes
        link_chars = [0] * num_nodes
        link_tags = [0] * num_nodes
        for node in reversed(self._visible[1:]):
            index = node.number
            parent = node.parent
            is_link = node.tag == "a"
            if is_link and "href" in node.attributes.lower():
                link_chars[index] = chars[index]
            chars[parent] += chars[index]
            link_chars[parent] += link_chars[index]
            tags[parent] += tags[index] + bool(node.tag)
            link_tags[parent] += link_tags[index] + is_link

        self._chars, self._link_chars = chars, link_chars
        self.density, self.density_sum = [0.0] * num_nodes, [0.0] * num_nodes
        link_ratio = link_chars[0] / (chars[0] or 1)
        for node in reversed(self._visible):
            i = node.number
            self.density[i] = composite_density(
                chars[i], tags[i], link_chars[i], link_tags[i], link_ratio
            )
            # Flatten formatting tags, so the text and blocks inside count as the parent's children.
            is_formatting = node.tag and node.tag != "a" and node.tag not in BLOCK_TAGS
            contribution = self.density_sum[i] if is_formatting else self.density[i]
            if i:
                self.density_sum[node.parent] += contribution

    def _weighted_sum(self, node: Node) -> float:
        return self.density_sum[node.number] * (
            _DECLARED_WEIGHT if node in self._declared else 1
        )

    def _parts(self, path: list[Node], min_density: float) -> list[Node]:
        """Return candidate subtrees: the enclosing article, else the container and continuations."""
        for node in path:
            if node.tag in ("article", "main"):
                return [node]
        subtrees = [path[0]]
        for height, node in enumerate(path[:-1]):
            siblings = (
                child for child in self._children[node.parent] if child is not node
            )
            subtrees += [
                sibling
                for sibling in siblings
                if self._continues(sibling, node, height, min_density)
            ]
        return subtrees

    def _continues(
        self, sibling: Node, node: Node, height: int, min_density: float
    ) -> bool:
        """Check if a sibling of the node ``height`` levels above the densest container is content."""
        if height < 2 and self._is_headline_of(sibling, node):
            return True
        # A paragraph directly under the body is more likely a notice than a lead paragraph.
        if height == 0 and node.parent != 0 and sibling.tag in TEXT_BLOCK_TAGS:
            return self.density[sibling.number] >= min_density
        return self.density[
            sibling.number
        ] >= _PATH_RATIO * min_density and self._is_alike(sibling, node)

    def _is_headline_of(self, sibling: Node, node: Node) -> bool:
        non_empty_tags = [
            child.tag
            for child in self._children[sibling.number]
            if self._chars[child.number]
        ]
        is_headline = sibling.tag == "h1" or non_empty_tags == ["h1"]
        return (
            is_headline
            and sibling.number < node.number
            and not self._has_headline(node)
        )

    def _is_alike(self, sibling: Node, node: Node) -> bool:
        """Check if the sibling has the same tag and is either a section or has enough prose."""
        if sibling.tag != node.tag:
            return False
        has_same_attributes = node.attributes and sibling.attributes == node.attributes
        threshold = _CONTINUATION_RATIO * self.density_sum[node.number]
        is_prose = has_same_attributes or self._has_blocks(sibling)
        return (
            node.tag == "section"
            or is_prose
            and self.density_sum[sibling.number] >= threshold
        )

    def _is_noise(self, node: Node, min_density: float, in_block: bool) -> bool:
        """Check if a subtree is below the density threshold and isn't just short content.

        Nodes inside a text block (``in_block``), such as table cells, are kept or dropped with it.
        """
        i = node.number
        density = self.density[i]
        chars = self._chars[i]
        link_chars = self._link_chars[i]
        if node.tag in ("div", "ol", "section", "ul") and 4 * link_chars > 3 * chars:
            return density <= min_density
        if density >= _PATH_RATIO * min_density:
            return False
        if node in self._doubtful:
            return True
        if node.tag not in ("article", "center", "div") or in_block:
            return False
        # Bare text counts as a paragraph only if its siblings have no paragraph markup either.
        is_paragraph = self._has_blocks(node) or not self._has_paragraph(
            self._nodes[node.parent]
        )
        return 5 * link_chars > chars or not is_paragraph


def _build_contains_tag_predicate(
    nodes: list[Node], tags: Collection[str]
) -> Callable[[Node], bool]:
    """Build an O(1) predicate that checks if a node or any descendant has one of the tags."""
    prefix_counts = [0, *accumulate(node.tag in tags for node in nodes)]
    return lambda node: prefix_counts[node.end] > prefix_counts[node.number]
