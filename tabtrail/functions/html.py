"""Extract text, links and cells from the machine-generated HTML in activity exports.

The exports are regular enough to parse with regexes, which keeps the work in the JVM. Quantifiers
are possessive, so long or truncated input causes neither backtracking nor a stack overflow.
"""

import json
import re
from collections.abc import Callable
from html.entities import html5, name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabtrail.functions.binding import let
from tabtrail.functions.text import all_matches, first_match, strip

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_TAGS_PATTERN = rf"(?:<[A-Za-z/!?]{_ATTRIBUTES_PATTERN}>?+)++"
_INVISIBLE_PATTERN = r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1\s*+>|\z))"
_ANCHOR_PATTERN = (
    rf"(?i)(<a(?=[\s>]){_ATTRIBUTES_PATTERN}>(?:[^<]++|<(?!/?a[\s>]|/div\b))*+)"
)
_PARAGRAPH_PATTERN = (
    rf"(?i)<p(?=[\s>]){_ATTRIBUTES_PATTERN}>((?:[^<]++|<(?!/?p[\s>]|/div\b))*+)"
)
_HREF_PATTERN = (
    r"""(?i)\A<a(?:(?!\shref\s*+=)(?:"[^"]*+"|'[^']*+'|[^>]))*+\shref\s*+=\s*+["']?+"""
    r"""((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+)"""
)
_ENTITY_OR_TEXT_PATTERN = (
    r"([^&]++|&(?:#[0-9]++;?+|#[xX]\p{XDigit}++;?+|\p{Alnum}++(?:;|(?!=)))?+)"
)

# Delimits text nodes during entity decoding. No entity decodes to this character.
_NODE_SEPARATOR = "\0"

# Named entities as JSON. Map lookups are linear scans, so the common HTML 4 names come first.
_NAMED_ENTITIES = json.dumps(
    {
        f"&{name}": html5[name]
        for name in sorted(
            html5, key=lambda name: (name[:-1] not in name2codepoint, html5[name])
        )
    }
)

# Numeric entities from 128 to 159 map to Windows-1252 characters.
_WINDOWS_1252 = "".join(
    bytes([code]).decode("cp1252", "ignore") or chr(code) for code in range(128, 160)
)

_BEFORE_DIV_TAG_PATTERN = r"(?i)(?=</?div\b)"
_UNCLOSED_INVISIBLE_PATTERN = r"(?is)\A(?:[^<]++|<(?!!--|(?:script|style)\b)|<!--.*?-->|<(script|style)\b.*?</\1\s*+>)*+<"


def _div_start_pattern(css_class: str) -> str:
    has_class = rf"""[^>]*?\s(?i:class)\s*+=\s*+["'](?:[^"'>]*\s)?{re.escape(css_class)}[\s"']"""
    return rf"<(?i:div)(?={has_class}){_ATTRIBUTES_PATTERN}>"


def split_at_divs(html: Column, css_class: str) -> Column:
    """Split a page after each div start tag with ``css_class``, dropping the leading fragment.

    This is cheap enough to run on a whole file; :func:`truncate_at_div_end` then trims each
    fragment to its element. Comments, scripts and style sheets are removed.
    """
    fragments = F.split(
        F.regexp_replace(html, _INVISIBLE_PATTERN, "<!>"), _div_start_pattern(css_class)
    )
    return F.filter(fragments, lambda _, index: index > 0)


def ends_in_invisible_element(html: Column) -> Column:
    """Return whether ``html`` ends inside an unclosed comment, script or style sheet."""
    return html.rlike(_UNCLOSED_INVISIBLE_PATTERN)


def truncate_at_div_end(html: Column) -> Column:
    """Truncate ``html``, which starts inside a div, just before that div's end tag."""
    padded = F.get(
        _extract_outermost_divs(html, lambda fragment: F.lit(False), depth=1), 0
    )
    return F.substr(padded, F.lit(2))


def extract_divs(html: Column, css_class: str) -> Column:
    """Extract the inner HTML of each outermost div with ``css_class``, in document order."""
    start_tag = rf"\A{_div_start_pattern(css_class)}"
    divs = _extract_outermost_divs(
        html, lambda fragment: fragment.rlike(start_tag), depth=0
    )
    return F.transform(divs, lambda div: F.regexp_replace(div, start_tag, ""))


def _extract_outermost_divs(
    html: Column, predicate: Callable[[Column], Column], depth: int
) -> Column:
    """Extract each outermost div matching ``predicate``, up to its end tag or the end of input.

    ``html`` is split before every div tag, and a fold over the fragments tracks the nesting level,
    starting at ``depth``. A space is prepended so that only div tags start a fragment with ``<``.
    """

    def make_state(
        index: Column, depth: Column, start_index: Column, divs: Column
    ) -> Column:
        fields = {"seen": index, "depth": depth, "first": start_index, "found": divs}
        return F.struct(*[value.alias(name) for name, value in fields.items()])

    def scan_fragments(fragments: Column) -> Column:
        def append_current_div(acc: Column) -> Column:
            div_fragments = F.slice(
                fragments, acc["first"] + 1, acc["seen"] - acc["first"]
            )
            return F.concat(acc["found"], F.array(F.array_join(div_fragments, "")))

        def update_state(acc: Column, fragment: Column) -> Column:
            is_outside = acc["depth"] == 0
            is_end_tag = fragment.startswith("</")
            opens_div = (
                fragment.startswith("<")
                & ~is_end_tag
                & (~is_outside | predicate(fragment))
            )
            return make_state(
                acc["seen"] + 1,
                acc["depth"]
                + F.when(opens_div, 1).when(~is_outside & is_end_tag, -1).otherwise(0),
                F.when(is_outside, acc["seen"]).otherwise(acc["first"]),
                F.when(
                    (acc["depth"] == 1) & is_end_tag, append_current_div(acc)
                ).otherwise(acc["found"]),
            )

        def finish(acc: Column) -> Column:
            return F.when(acc["depth"] > 0, append_current_div(acc)).otherwise(
                acc["found"]
            )

        initial_state = make_state(
            F.lit(0), F.lit(depth), F.lit(0), F.array().cast("array<string>")
        )
        return F.aggregate(fragments, initial_state, update_state, finish)

    return let(
        F.split(F.concat(F.lit(" "), html), _BEFORE_DIV_TAG_PATTERN), scan_fragments
    )


def first_paragraph(html: Column) -> Column:
    """Return the inner HTML of the first ``p`` element, or null if there is none."""
    return first_match(html, _PARAGRAPH_PATTERN)


def extract_anchors(html: Column) -> Column:
    """Extract each ``a`` element as a struct of decoded ``href`` (null if missing) and ``html``."""
    return F.transform(
        all_matches(html, _ANCHOR_PATTERN),
        lambda anchor: F.struct(
            decode_entities(first_match(anchor, _HREF_PATTERN)).alias("href"),
            anchor.alias("html"),
        ),
    )


def join_text_nodes(html: Column, separator: str) -> Column:
    """Decode and strip each text node, then join the non-empty ones with ``separator``."""
    nodes = F.regexp_replace(
        _decode_text_nodes(html), r"(?U)(?<!\s)\s*+\x00[\s\x00]*+", _NODE_SEPARATOR
    )
    node_separator = F.lit(_NODE_SEPARATOR)
    return F.replace(F.btrim(nodes, node_separator), node_separator, F.lit(separator))


def extract_text(html: Column) -> Column:
    """Extract the decoded text, preserving inner whitespace and stripping both ends."""
    return strip(F.replace(_decode_text_nodes(html), F.lit(_NODE_SEPARATOR)))


def decode_entities(text: Column) -> Column:
    """Decode named and numeric entities in a single pass, leaving unknown names unchanged."""
    entity_map = F.from_json(F.lit(_NAMED_ENTITIES), "map<string, string>")

    def decode_token(token: Column) -> Column:
        return (
            F.when(~token.startswith("&"), token)
            .when(token.startswith("&#"), _decode_numeric_entity(token))
            .otherwise(F.coalesce(entity_map[token], token))
        )

    return F.array_join(
        F.transform(all_matches(text, _ENTITY_OR_TEXT_PATTERN), decode_token), ""
    )


def _decode_text_nodes(html: Column) -> Column:
    """Return the decoded text nodes as one string, with a separator on both sides of each."""
    node_separator = F.lit(_NODE_SEPARATOR)
    nodes = decode_entities(F.regexp_replace(html, _TAGS_PATTERN, _NODE_SEPARATOR))
    return F.concat(node_separator, nodes, node_separator)


def _decode_numeric_entity(entity: Column) -> Column:
    decimal = first_match(entity, r"&#0*([0-9]{1,7});?\z")
    hexadecimal = first_match(entity, r"&#[xX]0*(\p{XDigit}{1,6});?\z")
    code_point = F.coalesce(decimal, F.conv(hexadecimal, 16, 10)).cast("int")
    utf32 = F.unhex(F.format_string("0000feff%08x", code_point))
    return (
        F.when(
            code_point.between(128, 159),
            F.substring(F.lit(_WINDOWS_1252), code_point - 127, 1),
        )
        .when(
            code_point.between(1, 0xD7FF) | code_point.between(0xE000, 0x10FFFF),
            F.decode(utf32, "UTF-32"),
        )
        .otherwise("�")
    )
