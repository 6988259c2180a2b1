"""Pipeline that turns raw documents into training tokens.

Each stage takes the Spark session, the previous stage's output and the table directory. Every stage
but the last preserves its input columns, whatever their names; only an integral ``n_chars`` is
recomputed when text is removed. Null text is treated as empty, long text is never truncated, and
empty input produces empty output. Repeated rows are ordinary duplicates: the second stage keeps one
of them, and every other stage processes them identically.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tabtrail.llm.byte_bpe import with_token_ids
from tabtrail.llm.corpus import prepare_for_python_udf
from tabtrail.llm.decontamination import decontaminate, drop_contaminated_remnants
from tabtrail.llm.queries import RANK_FILE, is_held_out, token_digests
from tabtrail.llm.simhash import drop_near_duplicates
from tabtrail.llm.suffix_dedup import remove_repeated_passages
from tabtrail.llm.toxicity import drop_toxic, fit_toxicity
from tabtrail.llm.vocabularies import resolve_tokenizer_path
from tabtrail.sources.scratch import apply_staged_steps
from tabtrail.sources.warehouse import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic.

    The models are trained on the ``documents`` table and its ``labels``, excluding the holdout set.
    """
    labels = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    models = fit_toxicity(read_table(spark, sf_dir, "documents"), labels)
    return drop_toxic(prepare_for_python_udf(docs), models)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(prepare_for_python_udf(docs))


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every passage of 200 bytes or more that occurs at least twice."""
    return _refresh_char_count(remove_repeated_passages(prepare_for_python_udf(docs)))


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are 5% or more ``benchmark`` text, and remove that text from the rest.

    The previous stage has already removed any test item shared by two documents, so a shortened
    document is also dropped if its original version in the ``documents`` table was contaminated.
    """
    original_docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    filtered_docs = drop_contaminated_remnants(
        prepare_for_python_udf(docs), prepare_for_python_udf(original_docs), benchmark
    )
    return _refresh_char_count(decontaminate(filtered_docs, benchmark))


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's packed ``token_ids``, with digests of the ids and the decoded text."""
    encoded = with_token_ids(
        prepare_for_python_udf(docs), resolve_tokenizer_path(RANK_FILE), decode=True
    )
    return encoded.select("doc_id", "n_tokens", *token_digests(), "token_ids")


STAGES = [
    ("toxicity", without_toxic),
    ("simhash_near_dedup", without_near_duplicates),
    ("suffix_array_dedup", without_repeated_passages),
    ("benchmark_decontamination", without_benchmark_items),
    ("byte_bpe", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean and tokenize ``documents``, staging intermediate results as shared Parquet files."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, tokenize) = STAGES
    steps = [partial(stage_fn, spark, sf_dir=sf_dir) for _, stage_fn in cleaning_stages]
    return tokenize(spark, apply_staged_steps(docs, steps), sf_dir)


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the text if the column exists and has an integral type."""
    data_type = docs.schema["n_chars"].dataType if "n_chars" in docs.columns else None
    if not isinstance(data_type, IntegralType):
        return docs
    return docs.withColumn(
        "n_chars", F.coalesce(F.length("text").try_cast(data_type), "n_chars")
    )
