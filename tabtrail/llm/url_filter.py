"""Apply URL allowlists and blocklists of any size using only built-in Spark functions."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabtrail.llm.corpus import to_valid_text
from tabtrail.operators.joins import lookup_join

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build a table for :func:`with_url_verdict` from a short list of ``(host, path, verdict)``."""
    rule_array = F.array(*[F.struct(*map(F.lit, rule)) for rule in rules])
    typed_array = rule_array.cast(
        "array<struct<host: string, path: string, verdict: string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(typed_array))


def with_url_verdict(
    df: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Add each ``url``'s ``host``, ``path``, best matching ``rule`` and ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters
    lowercased. The path runs from there to ``?`` or ``#``. Both are empty if the URL is null or
    has no ``://``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). A rule
    matches its host and all subdomains when its path is a prefix of the URL's path. The longest
    rule takes precedence, then the one with the longer host, then ``block``. If no rule matches,
    ``rule`` is null and the verdict is ``default``. A rule with a null path matches every path.
    Rules with a missing host or an unknown verdict are ignored.

    Each distinct host and path is expanded into the host suffixes and path prefixes that could
    equal a rule. These are joined to the rules on the first ``prefix_bytes`` of their SHA-256
    digests, and each candidate match is then verified against the full digest.
    """
    if default not in (ALLOW, BLOCK) or not 1 <= prefix_bytes <= 7:
        raise ValueError("default must be allow or block, and prefix_bytes from 1 to 7")
    host, path = (
        F.regexp_extract(to_valid_text("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed = df.withColumns({"host": _ascii_lower(host), "path": path}).drop(
        "rule", "verdict"
    )
    rules = _normalize_rules(rules)
    expressions = _build_lookup_expressions(
        parsed.select("host", "path").distinct(), rules
    )
    best_rules = _select_best_rules(expressions, rules, prefix_bytes)
    joined = lookup_join(parsed, best_rules, ["host", "path"], "left")
    return joined.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _normalize_rules(rules: DataFrame) -> DataFrame:
    return rules.select(
        _ascii_lower(to_valid_text("host")).alias("host"),
        to_valid_text("path").alias("path"),
        "verdict",
    ).filter((F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK))


def _hash_host_and_path(host: Column, path: Column) -> Column:
    # "?" can't occur in a URL's host or path, so as a delimiter it prevents host "a" with
    # path "/b" from colliding with host "a/b".
    return F.unhex(F.sha2(F.concat(host, F.lit("?"), path), 256))


def _build_lookup_expressions(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Expand each URL into one digest per host suffix and path prefix that could equal a rule."""
    label_count = F.size(F.split("host", r"\.")).alias("labels")
    # A shape is a (host label count, path length) pair. Each has one row, however many rules use it.
    shapes = rules.select(label_count, F.length("path").alias("length")).distinct()
    all_shapes = shapes.agg(F.collect_list(F.struct("labels", "length"))).scalar()
    exploded = urls.select(
        "host", "path", label_count, F.explode(all_shapes).alias("shape")
    )
    host_suffix = F.expr("substring_index(host, '.', -shape.labels)")
    return exploded.filter(
        "shape.labels <= labels AND shape.length <= length(path)"
    ).select(
        "host",
        "path",
        _hash_host_and_path(host_suffix, F.left("path", "shape.length")).alias(
            "digest"
        ),
    )


def _select_best_rules(
    expressions: DataFrame, rules: DataFrame, prefix_bytes: int
) -> DataFrame:
    """Return the highest-precedence rule for each host and path that has a match."""

    def digest_prefix(digest_col: str) -> Column:
        return F.conv(F.hex(F.substring(digest_col, 1, prefix_bytes)), 16, 10).cast(
            "long"
        )

    rule = F.concat("host", "path")
    precedence = F.struct(F.length(rule), F.length("host"), F.col("verdict") == BLOCK)
    hashed_rules = rules.select(
        _hash_host_and_path(F.col("host"), F.col("path")).alias("rule_digest"),
        F.struct(rule.alias("rule"), "verdict").alias("decision"),
        precedence.alias("precedence"),
    )
    candidates = lookup_join(
        expressions.withColumn("prefix", digest_prefix("digest")),
        hashed_rules.withColumn("prefix", digest_prefix("rule_digest")),
        ["prefix"],
        "inner",
    )
    # Digests are fixed-length, so startswith tests equality without making them a join key.
    return (
        candidates.filter(F.startswith("digest", "rule_digest"))
        .groupBy("host", "path")
        .agg(F.max_by("decision", "precedence").alias("decision"))
        .select("host", "path", "decision.*")
    )
