"""Unicode-aware string expressions that distinguish a missing match from an empty one."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabtrail.functions.binding import let


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace, including non-breaking spaces."""
    return F.regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def words(text: Column) -> Column:
    """Split ``text`` into words on runs of Unicode whitespace."""
    return all_matches(text, r"(?U)(\S++)")


def all_matches(text: Column, pattern: str) -> Column:
    """Return the first capture group of every match of ``pattern``."""
    return F.regexp_extract_all(text, F.lit(pattern))


def first_match(text: Column, pattern: str) -> Column:
    """Return the first capture group of the first match; null, not empty, if nothing matches."""
    return F.get(all_matches(text, pattern), 0)


def empty_to_null(text: Column) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def normalize_name(name: Column) -> Column:
    """Trim and lowercase a name so that comparisons ignore case and surrounding spaces."""
    return F.lower(F.trim(name))


def tokenize(title: Column) -> Column:
    """Split a title into lowercase tokens of two or more letters, numbers or underscores."""
    return all_matches(F.lower(title), r"([\p{L}\p{N}_]{2,}+)")


def title_terms(title: Column) -> Column:
    """Return a title's unigrams from :func:`tokenize`, followed by its space-joined bigrams."""

    def append_bigrams(unigrams: Column) -> Column:
        bigrams = F.transform(
            F.slice(unigrams, 2, F.array_size(unigrams)),
            lambda next_token, index: F.concat_ws(" ", unigrams[index], next_token),
        )
        return F.concat(unigrams, bigrams)

    return let(tokenize(title), append_bigrams)
