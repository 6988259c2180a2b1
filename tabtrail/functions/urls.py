"""Extract components from browser history URLs.

These functions use regexes because ``parse_url`` fails on spaces, pipes and hosts with
underscores, all of which are common in real histories.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabtrail.functions.text import empty_to_null, first_match, words

_SCHEME_PATTERN = r"\A[A-Za-z][A-Za-z0-9+.-]*+:"
_HOST_PATTERN = _SCHEME_PATTERN + r"//(?:[^/?#@]*+@)*+(\[[^\]/?#]*+\]|[^:/?#]++)"
_PATH_PATTERN = _SCHEME_PATTERN + r"(?://[^/?#]*+)?+/?+([^?#]*+)"
_SEARCH_QUERY_PATTERN = r"\A[^?#]*+\?(?:(?!q=)[^&#]*+&)*+q=([^&#]*+)"

_REPLACEMENT_CHARACTER = "�"


def url_host(url: Column) -> Column:
    """Extract the host as written, without user info or port; null if there is none."""
    return first_match(url, _HOST_PATTERN)


def url_path(url: Column) -> Column:
    """Extract the path without its leading slash, query or fragment; null if there is no scheme."""
    return first_match(url, _PATH_PATTERN)


def path_segment(path: Column, position: int) -> Column:
    """Return the path segment at the 1-based ``position``, or an empty string if out of range."""
    return F.split_part(path, F.lit("/"), F.lit(position))


def url_prefix(host: Column, path: Column, depth: int) -> Column:
    """Join the host and the first ``depth - 1`` path segments. Empty segments keep their slash."""
    parts = [host]
    for position in range(1, depth):
        parts += [F.lit("/"), path_segment(path, position)]
    return F.concat(*parts)


def site_domain(url: Column) -> Column:
    """Return the URL's site domain: its lowercase host without a leading ``www.``."""
    return F.regexp_replace(F.lower(url_host(url)), r"\Awww\.", "")


def extract_search_query(url: Column) -> Column:
    """Extract the URL-encoded value of the first ``q`` parameter; null if there is none."""
    return first_match(url, _SEARCH_QUERY_PATTERN)


def form_decode(text: Column) -> Column:
    """Decode form-encoded text, keeping any unescaped ``%``; null if escapes aren't valid UTF-8."""
    escaped = F.regexp_replace(text, r"%(?!\p{XDigit}{2})", "%25")
    # The decoder emits U+FFFD for invalid bytes, so mask existing ones before checking for it.
    masked = F.regexp_replace(escaped, f"(?i)%EF%BF%BD|{_REPLACEMENT_CHARACTER}", "_")
    return F.when(
        ~F.url_decode(masked).contains(_REPLACEMENT_CHARACTER), F.url_decode(escaped)
    )


def normalize_search_term(text: Column) -> Column:
    """Decode and lowercase a search term and collapse its whitespace; null if it ends up empty."""
    return empty_to_null(F.array_join(words(F.lower(form_decode(text))), " "))
