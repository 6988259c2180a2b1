"""Queries that run each corpus operator on its full table with production settings.

Large outputs, such as token ids and cleaned texts, are reported as SHA-256 digests so that two
runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabtrail.llm.byte_bpe import with_token_ids
from tabtrail.llm.corpus import to_utf8_bytes, repartition_if_small
from tabtrail.llm.decontamination import with_contamination
from tabtrail.llm.html_text import with_main_text
from tabtrail.llm.licenses import with_licenses
from tabtrail.llm.line_dedup import remove_frequent_lines
from tabtrail.llm.repetition import with_repetition_metrics
from tabtrail.llm.simhash import find_near_duplicate_groups
from tabtrail.llm.spans import remove_byte_spans, total_length
from tabtrail.llm.suffix_dedup import with_repeated_spans
from tabtrail.llm.toxicity import fit_toxicity, with_toxicity
from tabtrail.llm.url_filter import ALLOW, BLOCK, create_rule_table, with_url_verdict
from tabtrail.llm.vocabularies import resolve_tokenizer_path
from tabtrail.llm.word_pieces import with_token_counts
from tabtrail.sources.warehouse import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
PIECE_FILE = "piece_bpe_32k.model"

URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "documents")).select(
        "doc_id", "text"
    )


def _join_distinct_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set for evaluation; false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license ``labels`` and its highest confidence ``score``.

    The base columns locate the literal phrases "cc by", "general public license" and "all rights
    reserved", whether or not they are suppressed. To be conservative, ``labels`` always includes
    their labels; ``resolved_labels`` contains only those that remain after suppression.
    """
    base_mentions = F.filter(
        "license_mentions", lambda mention: mention["kind"] == "phrase"
    )
    resolved_labels = F.col("licenses")["label"]
    return with_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_mentions).cast("long").alias("n_base"),
        F.array_min(base_mentions["first_word"]).alias("first_word"),
        F.array_max(base_mentions["first_word"]).alias("last_word"),
        _join_distinct_labels(base_mentions["label"]).alias("base_labels"),
        _join_distinct_labels(F.concat(base_mentions["label"], resolved_labels)).alias(
            "labels"
        ),
        F.col("license_score").alias("score"),
        _join_distinct_labels(resolved_labels).alias("resolved_labels"),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    pages = repartition_if_small(read_table(spark, data_dir, "pages"))
    return with_main_text(pages).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def document_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it is ``kept``.

    A document fails the base check if it has fewer than 20 words, or if over 30% of its words are
    in repeated 8-grams. It is kept if it passes that check and has no ``failed_rules``.
    """
    n_words = F.col("n_words")
    n_repeated = F.col("repeated_ngram_words")[8]
    base_failed = (n_words < 20) | (100 * n_repeated > 30 * n_words)
    return with_repetition_metrics(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        n_repeated.alias("n_repeat_words"),
        base_failed.alias("base_failed"),
        (~base_failed & (F.size("failed_rules") == 0)).alias("kept"),
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def document_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and decoded bytes."""
    encoded = with_token_ids(
        _read_documents(spark, data_dir), resolve_tokenizer_path(RANK_FILE), decode=True
    )
    return encoded.select("doc_id", "n_tokens", *token_digests())


def token_digests() -> list[Column]:
    """Return SHA-256 digests of the ``token_ids`` and ``decoded`` columns."""
    return [
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with models trained without the ``held_out`` labels."""
    docs = _read_documents(spark, data_dir)
    models = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    return with_toxicity(docs, models).select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether ``URL_RULES`` allow or block each page; unmatched pages are allowed."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    verdicts = with_url_verdict(pages, create_rule_table(spark, URL_RULES))
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def document_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated 200-byte substrings and hash the remaining bytes."""
    spans = F.col("repeated_spans")
    return with_repeated_spans(_read_documents(spark, data_dir)).select(
        "doc_id",
        F.length(to_utf8_bytes()).cast("long").alias("n_bytes"),
        total_length(spans).alias("n_removed"),
        F.size(spans).cast("long").alias("n_spans"),
        F.sha2(remove_byte_spans(to_utf8_bytes(), spans), 256).alias("kept_sha256"),
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    fingerprint_hex = F.lpad(
        F.translate(F.hex("fingerprint"), "ABCDEF", "abcdef"), 16, "0"
    )
    return find_near_duplicate_groups(_read_documents(spark, data_dir)).withColumn(
        "fingerprint", fingerprint_hex
    )


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap ``benchmark`` and summarize the matching items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return with_contamination(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words, subword tokens and words the vocabulary cannot encode."""
    token_counts = with_token_counts(
        _read_documents(spark, data_dir), resolve_tokenizer_path(PIECE_FILE)
    )
    return token_counts.select("doc_id", "n_words", "n_tokens", "n_unknown")


def document_frequent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's lines found in ten or more documents and hash the remaining text."""
    return remove_frequent_lines(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(to_utf8_bytes(), 256).alias("kept_sha256"),
    )
