"""Tests for the number of data passes needed to train a high-traffic site's classifier."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from tabtrail.classifier import large_sites, solver, tasks
from tabtrail.schemas import TABLE_SCHEMAS
from tests.support.jobs import get_shuffled_columns, count_tasks


@pytest.fixture(scope="module")
def busy_site():
    """Return synthetic examples and a vocabulary that includes every bigram in their titles."""
    rng = np.random.default_rng(0)
    num_docs = 3_000
    copies = 100
    titles = [
        (20 ** rng.random(rng.integers(2, 9))).astype(int) for _ in range(num_docs)
    ]
    docs = [
        [*map(str, title), *(f"{a} {b}" for a, b in pairwise(title))]
        for title in titles
    ]
    true_weights = rng.normal(size=20) / 2
    topics = [
        ["some"] * int(true_weights[title].sum() > rng.logistic()) for title in titles
    ]
    vocab, doc_freq = np.unique(
        [term for doc in docs for term in set(doc)], return_counts=True
    )
    examples = [
        dict(domain="a", share=0, title_key=key, rows=copies, terms=doc, topics=labels)
        for key, (doc, labels) in enumerate(zip(docs, topics))
    ]
    site = dict(
        domain="a",
        share=0,
        shares=1,
        training_rows=num_docs * copies,
        terms=len(doc_freq),
    )
    site |= dict(
        vocabulary=vocab.tolist(), idf=(np.log(num_docs / doc_freq) + 1).tolist()
    )
    return pa.Table.from_pylist(examples), pa.Table.from_pylist([site])


def compute_log_losses(busy_site, state):
    trials = pa.table(
        {name: [state[name]] for name in ("domain", "label", "trial", "curvature")}
    )
    return tasks.share_log_losses(tasks.vectorize_share(*busy_site), trials).to_pylist()


def max_abs_gradient(busy_site, fit):
    params = np.append(fit["intercept"], fit["weights"])
    (sums,) = compute_log_losses(
        busy_site, fit | {"trial": params.tobytes(), "curvature": False}
    )
    return np.abs(np.frombuffer(sums["log_loss"])[1:] + np.append(0, params[1:])).max()


def test_single_task_solver_converges_quickly_with_frequent_bigrams(
    busy_site, monkeypatch
):
    log_loss = solver.SparseDesignMatrix.log_loss
    passes = []

    def log_loss_spy(*args):
        passes.append(1)
        return log_loss(*args)

    monkeypatch.setattr(solver.SparseDesignMatrix, "log_loss", log_loss_spy)
    fit = tasks.fit_share(*busy_site).to_pylist()[0]
    assert len(passes) < 60
    assert max_abs_gradient(busy_site, fit) < 1e-6


def test_distributed_solver_converges_quickly_with_frequent_bigrams(busy_site):
    examples, site = (table.to_pylist() for table in busy_site)
    positives = sum(example["rows"] for example in examples if example["topics"])
    state = large_sites._compute_next_state(
        [site[0] | {"label": "some", "positive_rows": positives}]
    )
    steps = 0
    while "trial" in state:
        state = large_sites._compute_next_state(
            [state, *compute_log_losses(busy_site, state)]
        )
        steps = steps + 1
    assert steps < 60
    assert max_abs_gradient(busy_site, state) < 1e-6


def test_step_with_few_tasks_skips_one_shuffle_with_same_result(spark, busy_site):
    problem = busy_site[1].to_pylist()[0] | {"label": "some", "positive_rows": 1_000}
    state = large_sites._compute_next_state([problem]) | {"block": 0, "shares": 2}
    states_df = spark.createDataFrame(
        [state], f"{TABLE_SCHEMAS['classifiers']}, {large_sites._PROGRESS_SCHEMA}"
    )
    packs = tasks.vectorize_share(*busy_site)["pack"]
    vectors = pa.table(
        {"domain": ["a", "a"], "block": [0, 0], "share": [0, 1], "pack": packs}
    )
    expected = large_sites._compute_next_state(
        [state, *compute_log_losses(busy_site, state)]
    )["trial"]

    for num_files, num_shuffles in ((2, 2), (17, 3)):
        tiles_df = large_sites._repartition_by_tile(
            spark.createDataFrame(vectors), num_files
        )
        next_states_df = large_sites._step(tiles_df, states_df, num_files)
        assert (
            sum("trial" in cols for cols in get_shuffled_columns(next_states_df))
            == num_shuffles
        )
        (next_state,) = next_states_df.collect()
        assert np.frombuffer(next_state.trial) == pytest.approx(np.frombuffer(expected))


def test_convergence_check_detects_unfinished_labels_in_one_task(spark):
    def make_states(active_condition):
        return spark.range(0, 12, 1, 12).selectExpr(
            f"if({active_condition}, 2L, NULL) AS shares"
        )

    assert (
        count_tasks(
            spark, lambda: large_sites._all_labels_finished(make_states("id >= 0"))
        )
        == 1
    )
    assert not large_sites._all_labels_finished(make_states("id = 11"))
    assert large_sites._all_labels_finished(make_states("id < 0"))
