"""Score toxicity by comparing language models trained on toxic and ordinary text."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabtrail.llm.batches import apply_to_texts, iter_batch_slices
from tabtrail.llm.corpus import to_valid_text
from tabtrail.llm.hashing import HASH_MULTIPLIER
from tabtrail.llm.kneser_ney import (
    ClassModels,
    extract_bigrams,
    estimate_models,
    bigram_keys,
)
from tabtrail.operators.joins import unique_column_name
from tabtrail.operators.layout import register_pickle_by_value
from tabtrail.sources.scratch import stage, temporary_stages

# Log-likelihood ratio (toxic minus ordinary) at which the score is 0.5.
_MARGIN = 2.0
# Sigmoid slope: the log-odds per unit of per-word log-likelihood ratio.
_STEEPNESS = 50.0

_SHINGLE_WORDS = 5
_NGRAM_COUNTS_SCHEMA = "before int, word int, count long, docs long, toxic_docs long"


@dataclass(frozen=True)
class TrainingSampleLimits:
    """Per-class limits on the labelled text used for training.

    These also bound the size of the models, which are broadcast to every executor: at most 76
    bytes per sampled word including its stem, and about a tenth of that in practice.
    """

    docs_per_class: int = 20_000
    words_per_class: int = 5_000_000


@temporary_stages()
def fit_toxicity(
    docs: DataFrame, labels: DataFrame, limits: TrainingSampleLimits | None = None
) -> ClassModels:
    """Fit the toxic and ordinary models on a hash-based sample of the labelled documents.

    ``labels`` has the columns ``doc_id`` and ``toxic`` (0 or 1). Rows with a null in either are
    ignored, and a document with conflicting labels is treated as toxic. If either class has no
    examples, the models are identical and classify nothing as toxic.

    Every sampled document is used, but duplicated text adds no evidence. A likely near-duplicate
    of a shorter document in the same class is therefore compared with that document, and
    contributes only the words outside the five-word shingles they actually share.
    """
    register_pickle_by_value()
    examples = _sample_training_examples(docs, labels, limits or TrainingSampleLimits())
    sums = [F.sum(name).alias(name) for name in ("count", "docs", "toxic_docs")]
    counts = stage(
        examples.mapInArrow(_count_ngrams, _NGRAM_COUNTS_SCHEMA)
        .groupBy("before", "word")
        .agg(*sums)
    )

    bigrams = counts.filter(F.col("before").isNotNull())
    context_counts = [
        bigrams.groupBy(F.col(key_col).alias("word")).agg(F.count("*").alias(name))
        for key_col, name in (("word", "predecessors"), ("before", "followers"))
    ]
    unigrams = (
        counts.filter(F.col("before").isNull())
        .drop("before")
        .join(context_counts[0], "word")
    )
    # Use a full join because the start-of-text token has followers but no unigram row.
    unigrams = stage(unigrams.join(context_counts[1], "word", "full").fillna(0))
    totals = unigrams.agg(
        F.count_if(F.col("count") > 0).alias("words"),
        *[F.sum(name).alias(name) for name in ("predecessors", "docs", "toxic_docs")],
    )
    return estimate_models(
        unigrams.filter("count != 1").toArrow(),
        bigrams.filter("count > 1").toArrow(),
        totals.fillna(0).first().asDict(),
    )


def with_toxicity(docs: DataFrame, models: ClassModels) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 that depends only on each row's text.

    The score compares ``toxic_log_likelihood`` with ``ordinary_log_likelihood``, both averaged per
    word or stem, and is at least 0.5 when the toxic model fits the text clearly better. Texts that
    are null or have no words get null likelihoods and a toxicity of 0.
    """
    temp_col = unique_column_name(docs, "likelihoods")
    likelihoods = F.col(temp_col)
    per_word_cols = {
        f"{label}_log_likelihood": F.try_divide(
            likelihoods[label], likelihoods["words"]
        )
        for label in ("toxic", "ordinary")
    }
    return (
        docs.withColumn(temp_col, _log_likelihoods(docs, models))
        .withColumns({**per_word_cols, "toxicity": _toxicity_score(likelihoods)})
        .drop(temp_col)
    )


def drop_toxic(
    docs: DataFrame, models: ClassModels, threshold: float = 0.5
) -> DataFrame:
    """Return the documents with :func:`toxicity <with_toxicity>` below ``threshold``, unchanged."""
    temp_col = unique_column_name(docs, "likelihoods")
    scored = docs.withColumn(temp_col, _log_likelihoods(docs, models))
    return scored.filter(_toxicity_score(F.col(temp_col)) < threshold).drop(temp_col)


def _log_likelihoods(docs: DataFrame, models: ClassModels) -> Column:
    bc_models = docs.sparkSession.sparkContext.broadcast(tuple(models))
    schema = "words long, ordinary double, toxic double"
    return apply_to_texts(
        to_valid_text(), schema, lambda: ClassModels(*bc_models.value).log_likelihoods
    )


def _toxicity_score(likelihoods: Column) -> Column:
    log_ratio = F.try_divide(
        likelihoods["toxic"] - likelihoods["ordinary"] - _MARGIN, likelihoods["words"]
    )
    return F.coalesce(1 / (1 + F.exp(-_STEEPNESS * log_ratio)), F.lit(0.0))


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, limits: TrainingSampleLimits
) -> DataFrame:
    """Return the ``text``, ``relative`` and ``toxic`` label of each sampled document.

    ``relative`` is the shortest text with the same label and MinHash, or null for that text itself.
    """
    doc_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("int") > 0).alias("toxic"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    ordinary, toxic = (
        doc_labels.filter(F.col("toxic") == is_toxic)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limits.docs_per_class)
        for is_toxic in (False, True)
    )
    sampled = docs.select("doc_id", to_valid_text().alias("text")).join(
        F.broadcast(ordinary.unionByName(toxic)), "doc_id"
    )
    texts = sampled.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    text_stats = apply_to_texts(
        F.col("text"), "words long, family long", lambda: _compute_lengths_and_minhashes
    )
    texts = stage(texts.withColumn("outline", text_stats))

    # These windows see one small row per sampled ID, so partitioning by class is bounded.
    hash_order = [F.xxhash64("doc_id"), "doc_id"]
    class_window = Window.partitionBy("toxic").orderBy(*hash_order)
    minhash_window = Window.partitionBy("toxic", "family").orderBy("bytes", *hash_order)
    selected_ids = stage(
        texts.select(
            "doc_id", "toxic", "outline.*", F.octet_length("text").alias("bytes")
        )
        .filter(F.col("words") <= limits.words_per_class)
        .withColumn("words", F.sum("words").over(class_window))
        .filter(F.col("words") <= limits.words_per_class)
        .select(
            "doc_id",
            F.nullif(F.first("doc_id").over(minhash_window), "doc_id").alias(
                "shortest"
            ),
        )
    )
    # Joining each MinHash group's shortest text to its other members at most doubles the sample.
    references = texts.selectExpr("doc_id AS shortest", "text AS relative").join(
        F.broadcast(selected_ids), "shortest"
    )
    selected = texts.join(F.broadcast(selected_ids), "doc_id")
    representatives = selected.filter(F.isnull("shortest")).withColumn(
        "relative", F.lit(None).cast("string")
    )
    near_duplicates = selected.filter(F.isnotnull("shortest")).join(
        references.drop("shortest"), "doc_id"
    )
    return representatives.unionByName(near_duplicates).select(
        "text", "relative", "toxic"
    )


def own_words(text: str, relative: str | None) -> str:
    """Return ``text`` without the words in shingles it shares with ``relative``, if given."""
    if relative is None:
        return text
    words = text.split()
    reference_words = relative.split()
    width = min(_SHINGLE_WORDS, len(words))

    def iter_shingles(tokens: list[str]) -> Iterator[tuple[str, ...]]:
        return zip(*(tokens[start:] for start in range(width)))

    reference_shingles = set(iter_shingles(reference_words))
    remaining = words[:]
    for start, shingle in enumerate(iter_shingles(words)):
        if shingle in reference_shingles:
            remaining[start : start + width] = [""] * width
    return " ".join(remaining)


def _compute_lengths_and_minhashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's word count and shingle MinHash, which near-duplicates tend to share."""
    _, words, text_ids = extract_bigrams(texts, with_stems=False)
    hashes = np.zeros(len(words), np.uint64)
    for lag in range(_SHINGLE_WORDS):
        same_text = (np.roll(text_ids, lag) == text_ids) & (
            np.arange(len(text_ids)) >= lag
        )
        hashes = (
            hashes + np.roll(words, lag).view(np.uint32) * same_text
        ) * HASH_MULTIPLIER
    # A text's first few shingles are incomplete, and count only if the text ends there.
    is_valid = same_text | (np.diff(text_ids, append=-1) != 0)
    minhashes = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(minhashes, text_ids[is_valid], hashes[is_valid].view(np.int64))
    return np.bincount(text_ids, minlength=len(texts)), minhashes


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial unigram and bigram counts. Unigram rows have a null ``before``."""
    for batch in iter_batch_slices(batches, "text"):
        deduplicated = map(
            own_words, batch["text"].to_pylist(), batch["relative"].to_pylist()
        )
        prev_words, words, text_ids = extract_bigrams(
            pa.array(deduplicated, pa.string())
        )
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        for keys, is_unigram in (
            (words, True),
            (bigram_keys(prev_words, words), False),
        ):
            unique_keys, ngram_ids = np.unique(keys, return_inverse=True)
            pair_keys = np.sort(ngram_ids * len(is_toxic) + text_ids)
            pair_ngrams, pair_texts = np.divmod(
                pair_keys[np.diff(pair_keys, prepend=-1) != 0], len(is_toxic)
            )
            positions = np.empty(len(unique_keys), np.intp)
            positions[ngram_ids] = np.arange(len(keys))
            yield pa.record_batch(
                {
                    "before": (
                        pa.nulls(len(positions), pa.int32())
                        if is_unigram
                        else prev_words[positions]
                    ),
                    "word": words[positions],
                    "count": np.bincount(ngram_ids),
                    "docs": np.bincount(pair_ngrams),
                    "toxic_docs": np.bincount(
                        pair_ngrams[is_toxic[pair_texts]], minlength=len(positions)
                    ),
                }
            )
