"""Find which partitions of a large benchmark each document may match, in one pass over the corpus.

A document can match a partition only if both contain a word window (n-gram) with the same hash. A
bitmap of the benchmark's hashes filters out nearly all of a document's windows map-side; only the
rest are shuffled and joined to the partitions on the full hash. There are no false negatives.
"""

from collections.abc import Sequence

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabtrail.llm.batches import apply_to_texts, make_slice_function
from tabtrail.llm.corpus import ROW_KEY
from tabtrail.llm.hashing import HASH_MULTIPLIER
from tabtrail.llm.words import folded_words
from tabtrail.operators.joins import lookup_join
from tabtrail.sources.scratch import stage

# The broadcast bitmap uses 32 to 64 bits per window, capped at 32 MB. Beyond eight million
# windows, more false positives reach the join.
_BITS_PER_WINDOW = 32
_MAX_BITMAP_BITS = 1 << 28

# The size of each bitmap returned by Spark's bitmap_construct_agg.
_PAGE_BITS = 1 << 15


def find_candidate_partitions(
    texts_df: DataFrame, benchmark_df: DataFrame, window_size: int
) -> DataFrame:
    """Return ``ROW_KEY``, ``bytes`` and ``part`` for each text and part that may share a window."""

    def hash_benchmark_windows(text: bytes) -> tuple[int, np.ndarray]:
        words = folded_words(text)
        width = min(window_size, len(words))
        return width, hash_windows(words, [width])

    benchmark_hashes = apply_to_texts(
        F.col("text"),
        "width int, hashes array<long>",
        lambda: make_slice_function(hash_benchmark_windows),
    )
    windows_df = benchmark_df.select("part", benchmark_hashes.alias("own"))
    windows_df = stage(
        windows_df.select("part", "own.width", F.explode("own.hashes").alias("hash"))
    )
    num_windows, widths = windows_df.agg(F.count("*"), F.collect_set("width")).first()
    num_bits = min(
        max(1 << (_BITS_PER_WINDOW * num_windows).bit_length(), _PAGE_BITS),
        _MAX_BITMAP_BITS,
    )
    bitmap = texts_df.sparkSession.sparkContext.broadcast(
        _build_bitmap(windows_df, num_bits)
    )

    def find_candidate_hashes(text: bytes) -> tuple[int, np.ndarray]:
        hashes = hash_windows(folded_words(text), widths)
        bit_indices = hashes & (num_bits - 1)
        return len(text), np.unique(
            hashes[bitmap.value[bit_indices >> 3] >> (bit_indices & 7) & 1 == 1]
        )

    candidate_hashes = apply_to_texts(
        F.col("text"),
        "bytes long, hashes array<long>",
        lambda: make_slice_function(find_candidate_hashes),
    )
    candidates_df = texts_df.select(*ROW_KEY, candidate_hashes.alias("own"))
    candidates_df = candidates_df.select(
        *ROW_KEY, "own.bytes", F.explode("own.hashes").alias("hash")
    )
    matches_df = lookup_join(
        candidates_df, windows_df.select("hash", "part").distinct(), ["hash"], "inner"
    )
    return matches_df.drop("hash").distinct()


def hash_windows(words: Sequence[bytes], widths: Sequence[int]) -> np.ndarray:
    """Hash every sliding window of words for each of the given widths."""
    word_hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    window_hashes = word_hashes
    results = [word_hashes[:0]]
    for width in range(1, max(widths, default=0) + 1):
        if width in widths:
            results.append(window_hashes)
        window_hashes = window_hashes[:-1] * HASH_MULTIPLIER + word_hashes[width:]
    return np.concatenate(results).view(np.int64)


def _build_bitmap(windows_df: DataFrame, num_bits: int) -> np.ndarray:
    bit_index = F.col("hash").bitwiseAND(num_bits - 1)
    pages = windows_df.groupBy(F.floor(bit_index / _PAGE_BITS))
    bitmap = np.zeros((num_bits // _PAGE_BITS, _PAGE_BITS // 8), np.uint8)
    for page_index, page in pages.agg(
        F.bitmap_construct_agg(bit_index % _PAGE_BITS)
    ).collect():
        bitmap[page_index] = np.frombuffer(page, np.uint8)
    return bitmap.ravel()
