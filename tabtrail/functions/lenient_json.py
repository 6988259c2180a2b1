"""Leniently parse the JSON object embedded in a language model's free-text reply.

The text is normalized with a few regex replacements and then parsed by Spark's JSON reader.
Values are parsed one level at a time, as strings, so a value of the wrong type never affects its
siblings. Use the ``parse_`` functions and :func:`as_string` to parse them further.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabtrail.functions.binding import let
from tabtrail.functions.text import first_match

_JSON_OPTIONS = {"allowSingleQuotes": "true", "allowNonNumericNumbers": "false"}
_STRING_MARKER = "~"

_DOUBLE_QUOTED_REST = r'''(?:[^"\\]++|\\[^'])*+"'''
_SINGLE_QUOTED_REST = r"""(?:[^'\\]++|\\.)*+'"""
_STRING = f"""(?:"{_DOUBLE_QUOTED_REST}|'{_SINGLE_QUOTED_REST})"""
_UNQUOTED = """[^"']"""
_WORD = r"[\p{L}\p{N}_]++"
_COLON = r"[ \t\r\n]*+:"

# Each pattern consumes string literals whole, so their contents are never modified.
_REPLACEMENTS = (
    # Remove comments.
    (rf"(?s)({_STRING})|//[^\r\n]*+|/\*.*?\*/", "$1 "),
    # Remove trailing commas.
    (rf"({_STRING}|[\[{{]\s*+,)|,(?=\s*+[\]}}])", "$1"),
    # Quote unquoted keys.
    (
        rf"\G((?:{_STRING}|{_WORD}(?!{_COLON})|(?!{_WORD}){_UNQUOTED})*+)({_WORD})",
        '$1"$2"',
    ),
    # Prefix strings with a marker, since "5" and 5 are indistinguishable when read as text.
    (
        f"""(["'])((?<="){_DOUBLE_QUOTED_REST}|(?<='){_SINGLE_QUOTED_REST})""",
        f"$1{_STRING_MARKER}$2",
    ),
    # Rewrite keys as values, since some URLs exceed the reader's maximum key length.
    (
        rf"\G((?:{_UNQUOTED}++|{_STRING}(?!{_COLON}))*+)({_STRING}){_COLON}",
        '$1"key":$2,"value":',
    ),
)
_ONLY_WHOLE_STRINGS = rf"\A((?:{_UNQUOTED}++|{_STRING})*+)\z"


def extract_json_candidate(reply: Column) -> Column:
    """Extract the substring from the first ``{`` to the last ``}``, or null if there is none."""
    return first_match(reply, r"(?s)\A[^{]*+(\{.*\})")


def parse_reply_members(reply: Column) -> Column:
    """Parse the reply's JSON object into ``key`` and ``value`` structs, sorted by key.

    Duplicate keys keep their last value. The result is null unless the entire output of
    :func:`extract_json_candidate` is exactly one object.
    """
    text = extract_json_candidate(reply)
    for pattern, replacement in _REPLACEMENTS:
        text = F.regexp_replace(text, pattern, replacement)
    # The reader ignores anything after the first value, so detect trailing content by wrapping
    # the text in an array that ends with a sentinel element.
    json_array = F.concat(
        F.lit("["), first_match(text, _ONLY_WHOLE_STRINGS), F.lit(',{"end":0}]')
    )
    objects = F.from_json(json_array, "array<map<string, string>>", _JSON_OPTIONS)
    sortable_members = F.transform(
        let(objects, _single_object_members),
        lambda entry, index: F.struct(
            entry["key"].alias("key"),
            (-index).alias("age"),
            entry["value"].alias("value"),
        ),
    )
    return let(F.sort_array(sortable_members), _deduplicate_by_key)


def get_member(members: Column, key: Column | str) -> Column:
    """Return the last value for ``key``, or null if it is missing or null."""
    matches = F.filter(members, lambda entry: entry["key"] == key)
    return F.try_element_at(matches, F.lit(-1))["value"]


def is_object(value: Column) -> Column:
    """Return whether the value is a JSON object."""
    return value.startswith("{")


def parse_object_members(value: Column) -> Column:
    """Parse a JSON object into ``key`` and ``value`` structs; null for any other type."""
    parsed = F.from_json(value, "map<string, string>", _JSON_OPTIONS)
    return F.when(is_object(value), let(parsed, _pair_keys_and_values))


def parse_array_elements(value: Column) -> Column:
    """Parse a JSON array into its elements; null for any other type."""
    return F.when(
        value.startswith("["), F.from_json(value, "array<string>", _JSON_OPTIONS)
    )


def as_string(value: Column) -> Column:
    """Return a JSON string without its marker; null for any other type."""
    return first_match(value, rf"(?s)\A{_STRING_MARKER}(.*)")


def filter_string_elements(elements: Column) -> Column:
    """Return the string elements in order, or an empty array if ``elements`` is null."""
    strings = F.filter(elements, lambda element: element.startswith(_STRING_MARKER))
    return F.coalesce(F.transform(strings, as_string), F.array())


def _pair_keys_and_values(parsed: Column) -> Column:
    """Pair up the keys and values that alternate in a parsed object."""
    keys_and_values = F.map_values(parsed)
    return F.transform(
        F.filter(keys_and_values, lambda _, index: index % 2 == 0),
        lambda key, index: F.struct(
            F.substr(key, F.lit(2)).alias("key"),
            F.get(keys_and_values, 2 * index + 1).alias("value"),
        ),
    )


def _single_object_members(objects: Column) -> Column:
    is_single_object = (F.size(objects) == 2) & F.map_contains_key(
        F.get(objects, 1), "end"
    )
    return F.when(is_single_object, _pair_keys_and_values(objects[0]))


def _deduplicate_by_key(members: Column) -> Column:
    return F.filter(
        members,
        lambda entry, index: ~entry["key"].eqNullSafe(F.get(members, index - 1)["key"]),
    )
