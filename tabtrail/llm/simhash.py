"""Near-duplicate document detection using SimHash fingerprints."""

import math
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabtrail.llm.batches import apply_to_texts, make_slice_function
from tabtrail.llm.corpus import (
    ROW_KEY,
    to_utf8_bytes,
    row_key,
    with_fields,
    with_row_key,
)
from tabtrail.llm.pivots import split_into_disjoint_masks, find_spanning_edges
from tabtrail.operators.components import connected_components
from tabtrail.operators.joins import lookup_join
from tabtrail.operators.layout import register_pickle_by_value, repartition_by_hash
from tabtrail.sources.scratch import stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SHARD_SIZE = 8_192

_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15

# Shards larger than this multiple of the target size are considered skewed and split again.
_SKEW_FACTOR = 8


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add each text's 64-bit SimHash as the long column ``fingerprint``.

    Words are split on ASCII whitespace, and A-Z is lowercased. A bit is set if it is set in more
    than half of the shingles' XXH64 hashes, so a tie gives 0. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a null or blank text has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    hash_batch = make_slice_function(
        lambda text: (compute_simhash(text, shingle_words),)
    )
    return with_fields(
        docs, apply_to_texts(to_utf8_bytes(), "fingerprint long", lambda: hash_batch)
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Rows are connected if the Hamming distance between their fingerprints is at most
    ``max_distance``; blank texts get no special treatment. ``component_id`` is the smallest
    ``doc_id`` in the connected component, and is null only if all its ids are null. Sharing a
    ``doc_id`` does not by itself connect rows.
    """
    grouped = _assign_duplicate_groups(docs, shingle_words, max_distance)
    return grouped.select(
        "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id in each :func:`find_near_duplicate_groups` group.

    Null ids sort last, and a hash of the text breaks ties between rows with the same id. Texts are
    joined only against the keys of dropped rows, which avoids shuffling them when few are dropped.
    """
    grouped = _assign_duplicate_groups(docs, shingle_words, max_distance)
    is_first = F.struct(*ROW_KEY) == F.struct(
        *[F.col(f"first.{name}") for name in ROW_KEY]
    )
    key_counts = grouped.groupBy(*ROW_KEY, is_first.alias("is_first")).count()
    keyed_docs, key_columns = with_row_key(docs)
    duplicate_keys = stage(key_counts.filter("count > 1 OR NOT is_first")).toDF(
        *key_columns, "is_first", "count"
    )
    deduplicated = keyed_docs.join(
        duplicate_keys.select(key_columns), key_columns, "left_anti"
    )
    repeated_first_keys = duplicate_keys.filter("is_first").select(key_columns)
    if not repeated_first_keys.isEmpty():
        deduplicated = deduplicated.union(
            keyed_docs.join(
                repeated_first_keys, key_columns, "left_semi"
            ).dropDuplicates(key_columns)
        )
    return deduplicated.drop(*key_columns)


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash of UTF-8 text as a signed 64-bit integer."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(width)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, share_size: int = SHARD_SIZE
) -> DataFrame:
    """Return edges that span each near-duplicate component of distinct ``fingerprint`` values.

    The full set of pairs is never materialized, because a dense cluster has far more pairs than
    members. Each shard from :func:`shard_fingerprints` is searched with a pivot table (see
    :mod:`~tabtrail.llm.pivots`). ``share_size`` is the target shard size and does not affect the
    resulting components.
    """
    if not 0 <= max_distance <= 6 or share_size < 2**max_distance:
        raise ValueError(
            "max_distance must be from 0 to 6, and share_size 2**max_distance or more"
        )
    register_pickle_by_value()

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        endpoints = find_spanning_edges(
            shard["fingerprint"].to_numpy().view(np.uint64), max_distance
        )
        return pa.table(
            [nodes.view(np.int64) for nodes in endpoints], ["fingerprint", "other"]
        )

    sharded = repartition_by_hash(
        shard_fingerprints(fingerprints, max_distance, share_size), "share"
    )
    return sharded.groupBy("share").applyInArrow(
        find_shard_edges, "fingerprint long, other long"
    )


def shard_fingerprints(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Assign each distinct ``fingerprint`` to several shards so near duplicates are co-located.

    Shards hold about ``shard_size`` rows and are identified by the ``share`` column. At distance
    2, a near-duplicate pair matches on at least one of three bit bands, so each band is hashed to
    a shard. Clusters of near duplicates can skew a shard. Its rows are then resharded by that band
    combined with each third of the remaining bits, until no shard is skewed.
    """
    pending = fingerprints.selectExpr("fingerprint", "0L AS mask")
    completed = []
    while True:
        pending = stage(pending)
        mask_counts = dict(pending.groupBy("mask").count().collect())
        sharded = _reshard_by_wider_masks(
            pending, mask_counts, max_distance, shard_size, len(completed)
        )
        if max(mask_counts.values(), default=0) <= _SKEW_FACTOR * shard_size:
            break
        skewed_shards = stage(
            sharded.groupBy("share")
            .count()
            .filter(F.col("count") > _SKEW_FACTOR * shard_size)
        )
        if skewed_shards.isEmpty():
            break
        completed.append(lookup_join(sharded, skewed_shards, ["share"], "left_anti"))
        pending = (
            lookup_join(sharded, skewed_shards, ["share"], "left_semi")
            .drop("share")
            .distinct()
        )
    return reduce(DataFrame.unionByName, completed, sharded).drop("mask")


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's id and ``fingerprint``, plus the id and key of its group's ``first`` row."""
    keyed_docs = docs.select("doc_id", "text", *row_key())
    fingerprints = stage(with_fingerprint(keyed_docs, shingle_words).drop("text"))
    edges = find_near_duplicate_edges(
        fingerprints.select("fingerprint").distinct(), max_distance
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    grouped = lookup_join(fingerprints, components, ["fingerprint"], "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    sort_key = F.struct(F.isnull("doc_id").alias("unnumbered"), "doc_id", *ROW_KEY)
    first_rows = grouped.groupBy("root").agg(F.min(sort_key).alias("first"))
    return lookup_join(grouped, first_rows, ["root"], "inner")


def _reshard_by_wider_masks(
    fingerprints: DataFrame,
    mask_counts: dict[int, int],
    max_distance: int,
    shard_size: int,
    seed: int,
) -> DataFrame:
    """Replicate each row per extension of its ``mask`` and hash the masked bits to a shard id."""
    masks, wider_masks, bucket_counts = [], [], []
    for mask, count in mask_counts.items():
        for band in split_into_disjoint_masks(~mask, max_distance):
            masks.append(mask)
            wider_masks.append((mask | band) % 2**64)
            bucket_counts.append(math.ceil(count / shard_size))
    mask_lookup = {
        "mask": np.array(masks, np.int64),
        "wider": np.array(wider_masks, np.uint64).view(np.int64),
        "slots": np.array(bucket_counts, np.int64),
    }
    # Safe to broadcast: the mask count is independent of corpus size (3, then 9, then 27 at distance 2).
    widened = fingerprints.join(
        F.broadcast(fingerprints.sparkSession.createDataFrame(pa.table(mask_lookup))),
        "mask",
    )
    bucket_expr = f"pmod(xxhash64({seed}, fingerprint & wider), slots)"
    shard_expr = f"xxhash64({seed}, mask, wider, {bucket_expr}) AS share"
    return widened.selectExpr(shard_expr, "fingerprint", "wider AS mask")
