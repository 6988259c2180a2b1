"""Small test corpora. All texts are synthetic."""

import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Output and internal column names used by the operators, plus one name that needs quoting.
CLASHING_NAMES = (
    "result row_id row_digest start end data words n_words fingerprint root first likelihoods "
    "toxic latest_hits repeated_spans label _key_hash odd.name hits is_first count n_chars uncut_id"
).split()

needs_vocabularies = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ,
    reason="set TOKENIZER_DIR to the folder of vocabulary files",
)


def random_text(seed: int, num_words: int) -> str:
    """Generate a text of random words with no long repeated word sequences."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdeéfghikölmnoprstu", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with null, blank and long texts, duplicates, and null, shared or extreme ids."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "one"),
        (5, random_text(5, 60)),
        (5, random_text(5, 60)),
        (6, random_text(6, 50)),
        (6, random_text(7, 50)),
        (None, random_text(8, 40)),
        (None, None),
        (
            0,
            "Ünï\N{NO-BREAK SPACE}CÖDE 日本語。テスト, 🙂 \x00 it's <|endoftext|>\n\nİ \x1c ß",
        ),
        (-(2**63), "a b"),
        (2**63 - 1, random_text(9, 40_000)),
    ]


def make_corpus(
    spark: SparkSession, rows, column_names=("doc_id", "text")
) -> DataFrame:
    """Create a DataFrame from (id, text) pairs."""
    ids, texts = zip(*rows) if rows else ((), ())
    columns = [pa.array(ids, pa.int64()), pa.array(texts, pa.string())]
    return spark.createDataFrame(pa.table(columns, list(column_names))).repartition(3)


def with_clashing_columns(docs_df: DataFrame) -> DataFrame:
    """Add a column with the sentinel value ``mine`` for each name in ``CLASHING_NAMES``."""
    return docs_df.withColumns(dict.fromkeys(CLASHING_NAMES, F.lit("mine")))


def untouched(row, replaced=()) -> bool:
    """Return whether all clashing columns not in ``replaced`` still hold the sentinel value."""
    return all(row[name] == "mine" for name in CLASHING_NAMES if name not in replaced)
