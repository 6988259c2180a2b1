"""License detection with ordered rules, using only built-in Spark functions and no shuffle."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabtrail.functions.binding import let
from tabtrail.llm.corpus import to_valid_text, with_fields
from tabtrail.llm.license_rules import LicenseRule, load_builtin_rules
from tabtrail.llm.words import WORD_PATTERN

_RULE_FIELDS = "rule: int, label: string, kind: string, priority: int"
_RULES_SCHEMA = f"array<struct<{_RULE_FIELDS}, keywords: array<string>, regex: string>>"
_MENTION_SCHEMA = f"struct<first_word: long, last_word: long, {_RULE_FIELDS}>"

# Rules run on text of the form "<0>first<1>second<", so each match includes its word positions.
_NUMBER_PATTERN = r"<\d+>"


def with_licenses(
    docs: DataFrame, rules: Sequence[LicenseRule] | None = None
) -> DataFrame:
    """Add columns for the licenses that each text names, quotes or links to.

    Matching ignores case and punctuation, and word positions are zero-based. The new columns are:

    - ``n_words``;
    - ``license_mentions``: every match of every rule, ordered by position, with its ``first_word``,
      ``last_word``, and the rule's index, ``label``, ``kind`` and ``priority``;
    - ``licenses``: the first unsuppressed mention of each rule, excluding denials;
    - ``license_score``: the highest priority in ``licenses``, scaled to the range 0 to 1.

    Each mention is compared, in order, with the last retained one. If contained in it, the mention
    is suppressed, as "CC BY" is by "CC BY-NC". On a partial overlap, the lower priority is
    suppressed and ties keep both. For identical spans, the higher priority wins, then the earlier
    rule. A null or blank text has no mentions and a score of 0.
    """
    rules = load_builtin_rules() if rules is None else rules

    def scan(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            let(
                _prefilter_rules(words, rules),
                lambda candidates: _find_mentions(words, candidates),
            ).alias("license_mentions"),
        )

    scanned_df = with_fields(
        docs,
        let(
            F.regexp_extract_all(F.lower(to_valid_text()), F.lit(WORD_PATTERN), 0), scan
        ),
    )
    licenses = F.filter(
        _filter_unsuppressed_mentions(F.col("license_mentions")),
        lambda m: m["kind"] != "denial",
    )
    max_priority = F.coalesce(F.array_max(F.col("licenses")["priority"]), F.lit(0))
    return scanned_df.withColumn("licenses", licenses).withColumn(
        "license_score", max_priority / 100
    )


def _typed_literal(value: list, schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), schema)


def _empty_mentions() -> Column:
    return F.array().cast(f"array<{_MENTION_SCHEMA}>")


def _prefilter_rules(words: Column, rules: Sequence[LicenseRule]) -> Column:
    """Return the rules whose keywords all occur in ``words``, or null if no keyword occurs."""
    rule_records = [
        {
            "rule": index,
            "label": rule.label,
            "kind": rule.kind,
            "priority": rule.priority,
            "keywords": rule.keywords,
            "regex": rf" (?:{rule.expression})(?=<)".replace(r"\w", "[^<>]").replace(
                " ", _NUMBER_PATTERN
            ),
        }
        for index, rule in enumerate(rules)
    ]
    keywords = {keyword for rule in rules for keyword in rule.keywords}
    spellings = sorted(
        keywords | {keyword.replace("licens", "licenc") for keyword in keywords}
    )

    def select_candidates(found: Column) -> Column:
        normalized = F.transform(
            found, lambda word: F.regexp_replace(word, "licenc", "licens")
        )
        return F.when(
            F.size(found) > 0, let(F.array_union(found, normalized), filter_by_keywords)
        )

    def filter_by_keywords(found: Column) -> Column:
        return F.filter(
            _typed_literal(rule_records, _RULES_SCHEMA),
            lambda rule: F.forall(
                rule["keywords"], lambda word: F.array_contains(found, word)
            ),
        )

    return let(
        F.array_intersect(words, _typed_literal(spellings, "array<string>")),
        select_candidates,
    )


def _find_mentions(words: Column, rules: Column) -> Column:
    """Return all matches sorted by start, then longest span, highest priority and rule order."""

    def with_sort_key(rule: Column, match: Column) -> Column:
        first, last = (
            F.regexp_extract(match, pattern, 1).cast("long")
            for pattern in (r"^<(\d+)", r".*<(\d+)")
        )
        fields = [
            rule[name].alias(name) for name in ("rule", "label", "kind", "priority")
        ]
        mention = F.struct(first.alias("first_word"), last.alias("last_word"), *fields)
        return F.struct(first, -last, -rule["priority"], mention.alias("mention"))

    def match_all_rules(indexed_text: Column) -> Column:
        def match_rule(rule: Column) -> Column:
            matches = F.regexp_extract_all(indexed_text, rule["regex"], 0)
            return F.transform(matches, lambda match: with_sort_key(rule, match))

        return F.sort_array(F.flatten(F.transform(rules, match_rule)))["mention"]

    def prefix_with_index(word: Column, index: Column) -> Column:
        return F.concat(F.lit("<"), index.cast("string"), F.lit(">"), word)

    indexed_text = F.concat(
        F.array_join(F.transform(words, prefix_with_index), ""), F.lit("<")
    )
    return F.when(F.size(rules) > 0, let(indexed_text, match_all_rules)).otherwise(
        _empty_mentions()
    )


def _filter_unsuppressed_mentions(mentions: Column) -> Column:
    """Return each rule's first unsuppressed mention, in a single pass with bounded state."""

    def make_state(accepted: Column, last: Column) -> Column:
        return F.struct(accepted.alias("settled"), last.alias("last"))

    def flush(acc: Column) -> Column:
        accepted, last = acc["settled"], acc["last"]
        is_new = last.isNotNull() & ~F.array_contains(accepted["rule"], last["rule"])
        return F.when(is_new, F.array_append(accepted, last)).otherwise(accepted)

    def resolve_overlap(acc: Column, mention: Column) -> Column:
        last = acc["last"]
        overlaps = mention["first_word"] <= last["last_word"]
        priority_diff = mention["priority"] - last["priority"]
        return (
            F.when(mention["last_word"] <= last["last_word"], acc)
            .when(overlaps & (priority_diff < 0), acc)
            .when(overlaps & (priority_diff > 0), make_state(acc["settled"], mention))
            .otherwise(make_state(flush(acc), mention))
        )

    return F.aggregate(
        mentions,
        make_state(_empty_mentions(), F.lit(None).cast(_MENTION_SCHEMA)),
        resolve_overlap,
        flush,
    )
