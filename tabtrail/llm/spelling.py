"""Map rare spelling variants of a word to its canonical form.

Two words are *neighbors* if their Levenshtein distance is 1: one inserted, deleted or substituted
code point. No task loads the whole vocabulary. If neighbors first differ within some range of the
longer word's positions, they share the prefix before and the suffix after that range. For each
half of a word, that prefix and suffix therefore form a *blocking key*. Keys are hashed into
blocks, each with its own :class:`~tabtrail.llm.position_index.PositionIndex`. The range of a
skewed key is halved repeatedly, down to a single position, where the key can match only one word
per letter of the alphabet.
"""

from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabtrail.llm.corpus import ascii_lower, to_valid_text
from tabtrail.llm.position_index import PositionIndex
from tabtrail.operators.joins import lookup_join
from tabtrail.operators.layout import register_pickle_by_value, repartition_by_hash
from tabtrail.sources.scratch import stage

# One or more ASCII or Latin-1 letters.
WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"

_RANGE_COLUMNS = ["length", "first", "end"]
_HALF_RANGE_KEY = [*_RANGE_COLUMNS, "outside"]
_NEIGHBOR_SUMMARY_SCHEMA = "word string, n_near long, best string, best_n long"


@dataclass(frozen=True)
class VariantRule:
    """Thresholds for which words are eligible and when one is a variant of another.

    A word needs at least ``least_length`` code points and ``least_count`` occurrences. Its
    preferred form must be at least ``ratio`` times as frequent. ``block_letters`` is the
    approximate size of one index and does not affect the result.
    """

    least_length: int = 5
    least_count: int = 3
    ratio: float = 2
    block_letters: int = 32_768

    def __post_init__(self):
        if self.ratio <= 1 or min(self.least_length, self.block_letters) < 1:
            raise ValueError(
                "ratio must be above 1, least_length and block_letters positive"
            )


def extract_word_occurrences(docs: DataFrame, pattern: str = WORD_PATTERN) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every match in each full text, with A-Z lowercased.

    Null or empty texts produce no rows. Duplicate input rows are not deduplicated.
    """
    words = F.regexp_extract_all(ascii_lower(to_valid_text()), F.lit(pattern), 0)
    return docs.select("doc_id", F.explode(words).alias("word"))


def find_spelling_variants(
    occurrences: DataFrame, rule: VariantRule = VariantRule()
) -> DataFrame:
    """Return one row per distinct ``word`` that meets the minimum length and count.

    ``n`` counts its occurrences and ``n_near`` its neighbors. ``form`` is the most frequent
    neighbor, with ties broken by code point order, and ``form_n`` is that neighbor's count. Both
    are null unless the count meets ``rule.ratio``. ``root`` is the canonical form reached by
    following ``form`` transitively, or the word itself if it has no form.

    Null words and other columns are ignored, long words are never truncated, and empty input
    produces empty output.
    """
    word_counts = stage(
        occurrences.groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(
            (F.col("n") >= rule.least_count) & (F.length("word") >= rule.least_length)
        )
    )
    is_variant = F.col("best_n") >= rule.ratio * F.col("n")
    word_forms = stage(
        word_counts.join(
            summarize_neighbors(word_counts, rule.block_letters), "word", "left"
        ).select(
            "word",
            F.when(is_variant, F.col("best")).alias("form"),
            "n",
            F.zeroifnull("n_near").alias("n_near"),
            F.when(is_variant, F.col("best_n")).alias("form_n"),
        )
    )
    roots = _resolve_roots(
        word_forms.filter(F.isnotnull("form")).selectExpr("word", "form AS root")
    )
    return word_forms.join(roots, "word", "left").select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def summarize_neighbors(words: DataFrame, block_letters: int) -> DataFrame:
    """Return the neighbor count ``n_near`` and most frequent neighbor ``best`` per distinct ``word``.

    Words without neighbors are omitted. Each pair is found in exactly one block, so blocks return
    partial aggregates and pairs are never materialized.
    """
    register_pickle_by_value()
    block_key = [*_RANGE_COLUMNS, "block"]
    blocks = repartition_by_hash(
        assign_candidate_blocks(words, block_letters), *block_key
    ).groupBy(block_key)
    best_neighbor = F.min(F.struct((-F.col("best_n")).alias("rarity"), "best"))
    return (
        blocks.applyInArrow(_find_neighbors_in_block, _NEIGHBOR_SUMMARY_SCHEMA)
        .groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), best_neighbor.alias("best"))
        .selectExpr("word", "n_near", "best.best", "-best.rarity AS best_n")
    )


def assign_candidate_blocks(words: DataFrame, block_letters: int) -> DataFrame:
    """Assign each word to a ``block`` for every range in which it could differ from a neighbor."""
    candidate_lengths = F.array(F.length("word"), F.length("word") + 1)
    members = words.select("word", "n", F.explode(candidate_lengths).alias("length"))
    total_letters = F.sum("length")
    block_counts = members.groupBy("length").agg(
        F.ceil(total_letters / block_letters).alias("blocks")
    )

    members = members.selectExpr("*", "0 AS first", "length AS end")
    completed = []
    while True:
        members = _explode_half_ranges(members)
        key_counts = members.filter("end - first > 1").groupBy(_HALF_RANGE_KEY).count()
        is_skewed = F.col("count") > F.greatest(
            block_letters / F.col("length"), F.lit(2)
        )
        skewed_keys = stage(key_counts.filter(is_skewed))
        if skewed_keys.isEmpty():
            break
        completed.append(
            lookup_join(members, skewed_keys, _HALF_RANGE_KEY, "left_anti")
        )
        members = stage(lookup_join(members, skewed_keys, _HALF_RANGE_KEY, "left_semi"))
    members = reduce(DataFrame.unionByName, completed, members)
    joined = lookup_join(members, block_counts, ["length"], "inner")
    return joined.select(
        "word", "n", *_RANGE_COLUMNS, F.pmod("outside", "blocks").alias("block")
    )


def _explode_half_ranges(members: DataFrame) -> DataFrame:
    """Emit one row per half of each range, hashing its prefix and suffix into ``outside``."""
    midpoint_expr = "int((first + end) div 2)"
    halves_expr = (
        f"stack(2, first, {midpoint_expr}, {midpoint_expr}, end) AS (first, end)"
    )
    prefix_suffix_hash = F.xxhash64(
        F.left("word", "first"), F.right("word", F.col("length") - F.col("end"))
    )
    return (
        members.selectExpr("word", "n", "length", halves_expr)
        .filter("first < end")
        .withColumn("outside", prefix_suffix_hash)
    )


def _find_neighbors_in_block(members: pa.Table) -> pa.Table:
    """Return each word's neighbor count and most frequent neighbor within one block.

    Words are sorted by descending frequency, so the lowest set bit of a bitset is its best word.
    """
    members = members.sort_by([("n", "descending"), ("word", "ascending")])
    length, start, end = (members[name][0].as_py() for name in _RANGE_COLUMNS)
    neighbor_counts, best = PositionIndex(
        members["word"].to_pylist(), length
    ).near_words(start, end)
    best = members.take(best[neighbor_counts > 0])
    return pa.table(
        {
            "word": members["word"].filter(neighbor_counts > 0),
            "n_near": neighbor_counts[neighbor_counts > 0],
            "best": best["word"],
            "best_n": best["n"],
        }
    )


def _resolve_roots(edges: DataFrame) -> DataFrame:
    """Resolve each ``word`` to its final ``root`` by pointer jumping, doubling the hops each pass."""
    while True:
        next_hops = edges.selectExpr("word AS root", "root AS further")
        joined = stage(lookup_join(edges, next_hops, ["root"], "left"))
        if joined.filter(F.isnotnull("further")).isEmpty():
            return edges
        edges = joined.select("word", F.coalesce("further", "root").alias("root"))
