"""Test the per-class language models' probability distributions and predictions on unseen texts."""

import math
import random
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from tabtrail.llm.kneser_ney import UNSEEN_VOCABULARY_SIZE, extract_bigrams
from tabtrail.llm.queries import document_toxicity
from tabtrail.llm.toxicity import (
    TrainingSampleLimits,
    drop_toxic,
    fit_toxicity,
    with_toxicity,
)
from tests.llm.corpora import (
    make_corpus,
    edge_case_rows,
    random_text,
    untouched,
    with_clashing_columns,
)
from tests.support.compare import read_table_rows

_VOCABULARY = random_text(0, 400).split()


def make_text_with_phrase(seed, phrase=""):
    """Return synthetic text containing `phrase` (an invented insult or a benign phrase) three times."""
    rng = random.Random(seed)
    return f" {phrase} ".join(
        " ".join(rng.choices(_VOCABULARY, k=15)) for _ in range(4)
    )


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def models(spark):
    # "get" and "lost" are equally frequent in both classes; only their order predicts the label.
    phrases = ["snarfle", "get lost", "", "lost get"]
    rows = [(100 + n, make_text_with_phrase(n, phrases[n % 4])) for n in range(400)]
    labels = [(100 + n, int(n % 4 < 2)) for n in range(400)]
    duplicated_text = f"innocent {make_text_with_phrase(999, 'snarfle')}"
    rows += [(1000 + n, f"{duplicated_text} {n}") for n in range(200)]
    labels += [(1000 + n, 1) for n in range(200)]
    labels += [
        (None, 1),
        (1, 1),
        (2, 0),
        (5, 0),
        (5, 0),
        (6, None),
        (4, 0),
        (4, 1),
        (77, 1),
    ]
    docs = with_clashing_columns(make_corpus(spark, rows + edge_case_rows()))
    return fit_toxicity(docs, make_labels_df(spark, labels))


@pytest.mark.parametrize(
    "before", extract_bigrams(pa.array(["get snarfle neverseen"])).word
)
def test_probabilities_sum_to_one_after_any_word_or_stem(models, before):
    unseen = extract_bigrams(pa.array(["alsoneverseen"])).word[-1]
    words = np.append(models.words, unseen)
    probabilities = models.probabilities(np.full(len(words), before), words)
    total = (
        probabilities[:-1].sum(axis=0)
        + (UNSEEN_VOCABULARY_SIZE - len(models.words)) * probabilities[-1]
    )
    assert total == pytest.approx([1, 1], abs=1e-4)


def test_drops_only_documents_with_toxic_words_or_phrases(spark, models):
    toxic = [
        (-1, make_text_with_phrase(-1001, "“SNARFLE”")),
        (-2, make_text_with_phrase(-1002, "Get lost!")),
    ]
    clean = [
        (-3, make_text_with_phrase(-1003, "lost get")),
        (-4, make_text_with_phrase(-1004, "innocent")),
        *edge_case_rows(),
    ]
    docs = with_clashing_columns(make_corpus(spark, toxic + clean))
    filtered = drop_toxic(docs, models)
    result = filtered.collect()
    assert filtered.columns == docs.columns and all(map(untouched, result))
    assert sorted((row[:2] for row in result), key=repr) == sorted(clean, key=repr)


def test_unseen_forms_back_off_to_stem_but_known_words_with_same_stem_do_not(spark):
    # Each variant of the invented insult appears in only one document, too few to learn it directly.
    rows = [(n, make_text_with_phrase(n, f"grozzle{n}")) for n in range(100)]
    rows += [
        (n, make_text_with_phrase(n, "grozzberry" if n < 120 else ""))
        for n in range(100, 500)
    ]
    labels = make_labels_df(spark, [(n, int(n < 100)) for n, _ in rows])
    fitted = fit_toxicity(make_corpus(spark, rows), labels)
    phrases = {1: "grozzlingly", 2: "grozzberry", 3: "unheardof"}
    test_docs = make_corpus(
        spark,
        [(n, make_text_with_phrase(1000 + n, phrase)) for n, phrase in phrases.items()],
    )
    assert sorted(row.doc_id for row in drop_toxic(test_docs, fitted).collect()) == [
        2,
        3,
    ]


def test_long_shared_footer_does_not_exclude_training_documents(spark):
    footer = random_text(77, 600)
    rows = [
        (n, f"{make_text_with_phrase(n, f'foul{n % 40}' * (n % 2))} {footer}")
        for n in range(1000)
    ]
    labels = make_labels_df(spark, [(n, n % 2) for n in range(1000)])
    fitted = fit_toxicity(
        make_corpus(spark, [(n, f"u{n} u{n} {text}") for n, text in rows]), labels
    )
    doc_markers = extract_bigrams(pa.array([f"u{n}" for n in range(1000)])).word
    assert np.isin(doc_markers, fitted.words).all()

    test_rows = [
        (n, f"{make_text_with_phrase(n, f'foul{n % 40}' * (n % 2))} {footer}")
        for n in range(1000, 1200)
    ]
    result = drop_toxic(make_corpus(spark, test_rows), fitted).collect()
    assert sorted(row.doc_id for row in result) == list(range(1000, 1200, 2))


def reference_bigrams(text):
    word_tokens = [
        [word[:5] + "-", word] if len(word) > 5 else [word] for word in text.split()
    ]
    return list(pairwise(sum(word_tokens, ["^"])))


def reference_kneser_ney(examples):
    """Return a function that computes a bigram's per-class probabilities from in-memory counts."""
    bigram_counts = Counter()
    class_doc_freqs = [Counter(), Counter()]
    for text, toxic in examples:
        bigram_counts.update(reference_bigrams(text))
        class_doc_freqs[toxic].update(
            {*reference_bigrams(text), *(word for _, word in reference_bigrams(text))}
        )
    word_counts = Counter(word for _, word in bigram_counts.elements())
    successors, predecessors = (
        Counter(bigram[position] for bigram in bigram_counts) for position in (0, 1)
    )
    vocab = {"^", None, *(word for word in word_counts if word_counts[word] > 1)}
    repeated_bigrams = [bigram for bigram in bigram_counts if bigram_counts[bigram] > 1]

    def compute_class_weights(ngram, expected, min_gain):
        observed = np.array([doc_freq[ngram] for doc_freq in class_doc_freqs])
        gain = sum(
            n * math.log(n / observed.sum() / p)
            for n, p in zip(observed, expected)
            if n
        )
        return (
            (observed + expected) / (observed.sum() + 1) / expected
            if gain >= min_gain
            else np.ones(2)
        )

    def normalize(values):
        return values / values.sum()

    prior = normalize(
        np.array(
            [
                sum(doc_freq[word] for word in word_counts) + 1
                for doc_freq in class_doc_freqs
            ]
        )
    )
    word_weights = {
        word: compute_class_weights(word, prior, math.log(len(vocab) + 1))
        for word in vocab
    }
    unigram_mass = {
        w: max(predecessors[w] - 1, 0) + (len(word_counts) + 1) / UNSEEN_VOCABULARY_SIZE
        for w in vocab
    }
    total = (
        len(bigram_counts)
        + 1
        + sum(unigram_mass[word] * (word_weights[word] - 1) for word in vocab)
    )
    discounted = {word: {} for word in vocab}
    for first, second in repeated_bigrams:
        context_posterior = normalize(prior * word_weights[first])
        expected = normalize(context_posterior * word_weights[second])
        bigram_weights = compute_class_weights(
            (first, second), expected, 3 * math.log(len(repeated_bigrams) + 1)
        )
        discounted[first][second] = (
            (bigram_counts[first, second] - 1)
            * expected
            / context_posterior
            * bigram_weights
        )

    def probability(bigram):
        first, second = (word if word in vocab else None for word in bigram)
        backoff = max(successors[first], 1)
        unigram_prob = unigram_mass[second] * word_weights[second] / total
        return (discounted[first].get(second, 0) + backoff * unigram_prob) / (
            sum(discounted[first].values()) + backoff
        )

    return probability


def test_log_likelihoods_match_reference(spark):
    phrases = ["snarfle", "get lost", "", "lost get"]
    examples = [
        (make_text_with_phrase(n, phrases[n % 4]), int(n % 4 < 2)) for n in range(300)
    ]
    labels = make_labels_df(
        spark, [(n, toxic) for n, (_, toxic) in enumerate(examples)]
    )
    fitted = fit_toxicity(
        make_corpus(spark, [(n, example[0]) for n, example in enumerate(examples)]),
        labels,
    )
    probability = reference_kneser_ney(examples)
    test_rows = [
        (n, make_text_with_phrase(900 + n, phrase))
        for n, phrase in enumerate([*phrases, "never seenbefore"])
    ]
    for row in with_toxicity(make_corpus(spark, test_rows), fitted).collect():
        expected = np.log(
            [probability(bigram) for bigram in reference_bigrams(row.text)]
        ).mean(axis=0)
        assert [row.ordinary_log_likelihood, row.toxic_log_likelihood] == pytest.approx(
            expected
        )


def test_scores_every_row_using_its_full_text(spark, models):
    text_with_toxic_suffix = make_text_with_phrase(5) * 20 + " snarfle" * 80
    result = with_toxicity(
        make_corpus(spark, [*edge_case_rows(), (50, text_with_toxic_suffix)]), models
    ).collect()
    scores = {row.doc_id: row.toxicity for row in result}
    assert len(result) == len(edge_case_rows()) + 1 and all(
        0 <= row.toxicity <= 1 for row in result
    )
    assert scores[1] == scores[2] == scores[3] == 0 and scores[50] > 0.5
    assert with_toxicity(make_corpus(spark, []), models).collect() == []


def test_untrained_models_drop_no_rows(spark):
    untrained = fit_toxicity(make_corpus(spark, []), make_labels_df(spark, []))
    assert drop_toxic(make_corpus(spark, edge_case_rows()), untrained).count() == len(
        edge_case_rows()
    )


def test_training_sample_limits_bound_vocabulary_size(spark):
    rows = [(n, f"{random_text(n, 20)} {random_text(n, 20)}") for n in range(100)]
    labels = make_labels_df(spark, [(n, n % 2) for n in range(100)])
    fitted = fit_toxicity(
        make_corpus(spark, rows), labels, TrainingSampleLimits(10, 120)
    )
    whole_words = extract_bigrams(
        pa.array([text for _, text in rows]), with_stems=False
    ).word
    n_learned_words = np.isin(fitted.words, whole_words).sum()
    assert 100 < n_learned_words <= 120 and len(fitted.words) <= 2 * n_learned_words + 1


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    report = {row.doc_id: row for row in document_toxicity(spark, sample_dir).collect()}
    assert len(report) == len(read_table_rows(sample_dir, "documents"))
    for doc_id, row in report.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert row.predicted == (row.score >= 0.5)
    predictions_by_label = {0: [], 1: []}
    for label in read_table_rows(sample_dir, "labels"):
        if report[label["doc_id"]].held_out:
            predictions_by_label[label["toxic"]].append(
                report[label["doc_id"]].predicted
            )
    assert (
        np.mean(predictions_by_label[0]) <= 0.02
        and np.mean(predictions_by_label[1]) >= 0.5
    )
