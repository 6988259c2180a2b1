"""Test the title classifiers against an exact dense reference implementation."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabtrail.classifier import features, large_sites, prediction, solver, training
from tabtrail.plain_sql import render_sql
from tabtrail.schemas import TABLE_SCHEMAS
from tabtrail.sources.scratch import stage
from tabtrail.sources.warehouse import Sandbox, read_table
from tests.support.compare import assert_same_rows, run_sql, read_table_rows
from tests.support.jobs import get_shuffled_columns
from tests.support.plain_classifier import fit_reference_classifiers


@pytest.fixture(scope="module")
def exact(data_dir):
    return fit_reference_classifiers(read_table_rows(data_dir, "url_topics"))


def expected_fit_rows(classifiers):
    return [
        (
            domain,
            label,
            model.rows,
            count,
            len(model.idf),
            label not in model.fits,
            model.fits.get(label, [None])[-1],
        )
        for domain, model in classifiers.items()
        for label, count in model.positives.items()
    ]


def test_training_converges_to_reference_objective(spark, data_dir, exact):
    assert_same_rows(
        training.train_topic_classifier(spark, data_dir), expected_fit_rows(exact), 1e-8
    )


def test_pending_url_predictions_match_reference(spark, data_dir, exact):
    query = (
        f"FROM ({render_sql('first_visits')}) ANTI JOIN url_topics USING (domain, url)"
    )
    pending = [
        row[:3] for row in run_sql(data_dir, query).fetchall() if row[0] in exact
    ]
    predicted = prediction.predict_topics(spark, data_dir).collect()
    assert sorted(row[:3] for row in predicted) == sorted(pending)
    assert [
        row for row in predicted if not exact[row.domain].allows(row.title, row.topics)
    ] == []


def test_holdout_counts(spark, data_dir):
    def is_held_out(row):
        return (
            row["url"] is not None
            and hashlib.md5(row["url"].encode()).hexdigest() < "4"
        )

    rows = [
        r
        for r in read_table_rows(data_dir, "url_topics")
        if r["title"] is not None and set(r["topics"]) - {None}
    ]
    models = fit_reference_classifiers(row for row in rows if not is_held_out(row))
    holdout = {domain: [] for domain in models}
    for row in rows:
        if is_held_out(row) and row["domain"] in models:
            holdout[row["domain"]].append(
                (row["topics"], *models[row["domain"]].bounds(row["title"]))
            )

    metrics = prediction.classifier_holdout_quality(spark, data_dir).collect()
    labels = {
        (r["domain"], label)
        for r in rows
        for label in set(r["topics"]) - {None}
        if holdout.get(r["domain"])
    }
    assert sorted(row[:2] for row in metrics) == sorted(labels)
    for (
        domain,
        label,
        test_rows,
        actual,
        predicted,
        true_positives,
        precision,
        recall,
    ) in metrics:
        y_true, lower, upper = (
            [label in sets[i] for sets in holdout[domain]] for i in range(3)
        )
        assert (test_rows, actual) == (len(y_true), sum(y_true))
        assert sum(lower) <= predicted <= sum(upper)
        assert (
            sum(map(min, y_true, lower))
            <= true_positives
            <= sum(map(min, y_true, upper))
        )
        assert precision == (true_positives / predicted if predicted else None)
        assert recall == (true_positives / actual if actual else None)


def test_distributed_training_matches_single_task_training(spark, awkward_dir):
    labels_df = read_table(spark, awkward_dir, "url_topics")
    df = features.training_rows(
        labels_df.filter("domain IN ('news.test', 'solo.example')")
    )
    pages_df = labels_df.select("domain", "title").distinct()

    def get_fits_and_predictions(classifiers_df):
        fits_df = classifiers_df.drop("weights", "intercept", "idf")
        return fits_df, prediction.with_predicted_topics(
            pages_df, classifiers_df, pages_per_share=7
        )

    single_task = get_fits_and_predictions(training.train(df, max_terms=30))
    distributed = get_fits_and_predictions(
        training.train(df, max_terms=30, task_bytes=1)
    )
    for actual_df, expected_df in zip(distributed, single_task):
        assert_same_rows(actual_df, expected_df.collect(), 1e-7)


def test_small_and_large_sites_are_trained_in_one_call(spark):
    df = spark.range(66).selectExpr(
        "if(id < 6, 'small', 'large') AS domain",
        "if(id % 2 = 0, 'chess opening ', 'garden tools ') || (id + 10) AS title",
        "array(string(id % 2)) AS topics",
    )
    fits_df = training.train(df, task_bytes=500).filter("label IS NOT NULL")
    count_cols = "training_rows", "positive_rows", "terms"
    assert_same_rows(
        fits_df.select(
            "domain", "label", *count_cols, F.isnull("weights"), "objective"
        ),
        expected_fit_rows(
            fit_reference_classifiers(row.asDict() for row in df.collect())
        ),
        1e-8,
    )


def test_sharded_training_with_label_blocks_recovers_from_cache_loss(
    spark, monkeypatch
):
    df = spark.range(40).selectExpr(
        "'large' AS domain",
        "elt(int(id % 3) + 1, 'chess opening', 'garden tools', '?') AS title",
        "array('all', 'half ' || id % 2, 'third ' || id % 3) AS topics",
    )
    original_step, plans = large_sites._step, []

    def step_spy(tiles, states, files):
        if len(plans) == 2:
            spark.catalog.clearCache()
        next_states_df = original_step(tiles, states, files)
        plans.append(next_states_df._jdf.queryExecution().executedPlan().toString())
        return next_states_df

    monkeypatch.setattr(large_sites, "ROWS_PER_SHARE", 1)
    monkeypatch.setattr(large_sites, "LABELS_PER_BLOCK", 2)
    monkeypatch.setattr(large_sites, "_step", step_spy)
    monkeypatch.delattr(type(spark.sparkContext), "broadcast")
    fits_df = training.train(df, task_bytes=1).filter("label IS NOT NULL")
    count_cols = "training_rows", "positive_rows", "terms"
    assert_same_rows(
        fits_df.select(
            "domain", "label", *count_cols, F.isnull("weights"), "objective"
        ),
        expected_fit_rows(
            fit_reference_classifiers(row.asDict() for row in df.collect())
        ),
        1e-8,
    )
    plan_above_cache = (
        plans[0].split("FlatMapCoGroupsInArrow")[1].split("InMemoryTableScan")[0]
    )
    assert "Exchange" not in plan_above_cache


def test_results_do_not_depend_on_which_sites_are_sharded(
    spark, awkward_dir, monkeypatch
):
    df = features.training_rows(read_table(spark, awkward_dir, "url_topics"))
    baseline = training.train(df).drop("weights", "intercept", "idf").collect()
    monkeypatch.setattr(training, "_SHARE_BYTES", 50)
    monkeypatch.setattr(training, "_DIVIDED_SITES", 2)
    assert_same_rows(
        training.train(df).drop("weights", "intercept", "idf"), baseline, 1e-8
    )


def test_job_count_does_not_scale_with_number_of_large_sites(spark):
    def count_training_jobs(n_sites):
        df = spark.range(20 * n_sites).selectExpr(
            "string(id div 20) AS domain",
            "if(id % 2 = 0, 'chess opening', 'garden tools') AS title",
            "array(string(id % 2)) AS topics",
        )
        spark.sparkContext.setJobGroup(f"{n_sites} sites", "")
        fits_df = training.train(df, task_bytes=1).filter("objective IS NOT NULL")
        assert fits_df.count() == 2 * n_sites
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(f"{n_sites} sites")
        )

    assert count_training_jobs(8) <= count_training_jobs(1) + 5


def test_solver_converges_in_few_passes_on_large_site():
    rng = np.random.default_rng(0)
    n_rows = 20_000
    n_terms = 500
    row_idx = np.arange(n_rows).repeat(4)
    col_idx = (n_terms ** rng.random(len(row_idx))).astype(int) - 1
    matrix = solver.SparseDesignMatrix(
        row_idx, col_idx, np.full(len(row_idx), 0.5), n_rows
    )
    true_coefs = rng.normal(size=(1, n_terms + 1))
    y = matrix.scores(true_coefs) + rng.logistic(size=n_rows) > 0
    row_weights, passes = np.full(n_rows, 20), 0

    optimizer = solver.LbfgsOptimizer(
        [solver.LabelProblem("a", "b", 20 * n_rows, 20 * y.sum(), n_terms)]
    )
    while len(optimizer.waiting):
        optimizer.advance(
            matrix.log_loss(row_weights, y, optimizer.trials, optimizer.wants_curvature)
        )
        passes += 1
    coefs = np.append(optimizer.fits[0]["intercept"], optimizer.fits[0]["weights"])
    gradient = matrix.log_loss(row_weights, y, coefs[None])[0, 1:] + np.append(
        0, coefs[1:]
    )
    assert np.abs(gradient).max() < 1e-6
    assert passes < 120


def test_preconditioned_solver_converges_in_single_task_and_distributed_modes(
    spark, monkeypatch
):
    df = spark.range(30).selectExpr(
        "'large' AS domain",
        "elt(int(id % 3) + 1, 'chess opening', 'chess tools', '?') AS title",
        "array('all', if(id % 3 = 0 OR id = 1, 'some', 'rest')) AS topics",
    )
    expected = expected_fit_rows(
        fit_reference_classifiers(row.asDict() for row in df.collect())
    )
    monkeypatch.setattr(solver, "_ROWS_TO_RESCALE", 1)
    monkeypatch.setattr("tabtrail.classifier.tasks._ROWS_PER_PACK", 3)
    count_cols = "training_rows", "positive_rows", "terms"
    for task_bytes in (training.TASK_BYTES, 1):
        fits_df = training.train(df, task_bytes=task_bytes).filter("label IS NOT NULL")
        actual_df = fits_df.select(
            "domain", "label", *count_cols, F.isnull("weights"), "objective"
        )
        assert_same_rows(actual_df, expected, 1e-8)


def test_solver_step_task_count_does_not_scale_with_shuffle_partitions(
    spark, configure, monkeypatch
):
    df = spark.range(20).selectExpr(
        "'large' AS domain",
        "if(id % 2 = 0, 'chess opening', 'garden tools') AS title",
        "array(string(id % 2)) AS topics",
    )
    original_step = large_sites._step
    sc = spark.sparkContext

    def step_spy(tiles, states, files):
        sc.setJobGroup("solver steps", "")
        return original_step(tiles, states, files)

    configure({"spark.sql.shuffle.partitions": "20"})
    monkeypatch.setattr(large_sites, "_step", step_spy)
    training.train(df, task_bytes=1)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("solver steps"))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage_info.numTasks for stage_info in stages if stage_info) <= 2


def test_vocabulary_keeps_the_most_frequent_terms_and_breaks_ties_by_term(spark):
    rows = [
        ("a", "spark sql"),
        ("a", "Spark SQL"),
        ("a", "spark ml"),
        ("a", "?"),
        ("b", "zz yy xx"),
    ]
    titles_df = features.get_distinct_titles(
        spark.createDataFrame(rows, "domain string, title string")
    )
    vocab_df = features.build_vocabulary(titles_df, max_terms=2).select(
        "domain", "term", "term_count"
    )
    assert_same_rows(
        vocab_df,
        [("a", "spark", 3), ("a", "spark sql", 2), ("b", "xx", 1), ("b", "yy", 1)],
    )


def test_saved_classifiers_are_reused_and_missing_ones_trained(spark, awkward_dir):
    warehouse = Sandbox(spark, awkward_dir)
    initial = training.load_or_train(
        warehouse, spark.sql("SELECT 'news.test' AS domain")
    ).collect()
    assert {row.domain for row in initial} == {"news.test"}

    new_labels_df = warehouse.read("url_topics").withColumn(
        "topics", F.lit(["Added Later"])
    )
    warehouse.append("url_topics", new_labels_df)
    saved_df = training.load_or_train(warehouse)
    assert_same_rows(saved_df.filter("domain = 'news.test'"), initial)
    assert saved_df.filter("label = 'Added Later'").count() == 5


def test_training_excludes_classifier_generated_labels(spark, awkward_dir):
    labels_df = read_table(spark, awkward_dir, "url_topics")
    assert features.training_rows(
        labels_df.withColumn("label_source", F.lit("model"))
    ).isEmpty()


def test_top_terms_are_ranked_by_weight(spark, data_dir, exact):
    top_terms = training.classifier_top_terms(spark, data_dir).collect()
    assert {row.place for row in top_terms} == set(range(1, 11))
    for domain, label, rank, term, weight in top_terms:
        weights = exact[domain].fits[label][0]
        assert weight == pytest.approx(weights[exact[domain].index[term]], abs=1e-5)
        assert weight == pytest.approx(np.sort(weights)[-rank], abs=1e-5)


def test_prediction_shuffles_pages_once(spark, configure):
    model_parts = [
        {"vocabulary": ["chess"], "idf": [1.0]},
        {"label": "Chess", "intercept": -1.0, "weights": [2.0]},
    ]
    fits = [
        part | {"domain": domain}
        for domain in ("small", "large", "idle")
        for part in model_parts
    ]
    classifiers_df = stage(spark.createDataFrame(fits, TABLE_SCHEMAS["classifiers"]))
    pages_df = spark.range(3_000).selectExpr(
        "elt(int(least(id div 2, 3)) + 1, 'small', 'untrained', NULL, 'large') AS domain",
        "if(id % 2 = 0, 'chess ', 'garden ') || sha2(string(id), 256) AS title",
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "10k"})
    labelled_df = prediction.with_predicted_topics(
        stage(pages_df), classifiers_df, pages_per_share=500
    )
    assert sum("title" in columns for columns in get_shuffled_columns(labelled_df)) == 1
    assert_same_rows(
        labelled_df.groupBy("domain", "topics").count(),
        [
            (site, topics, n)
            for site, n in (("small", 1), ("large", 1_497))
            for topics in ([], ["Chess"])
        ],
    )


def test_sites_are_sharded_only_to_increase_parallelism():
    uniform_sizes = {f"site {i}": 1_000_000 for i in range(63)}
    assert training._compute_shard_counts(uniform_sizes, slots=8) == {}
    assert training._compute_shard_counts(
        uniform_sizes | {"large": 15_000_000}, slots=8
    ) == {"large": 5}
    assert training._compute_shard_counts(uniform_sizes, slots=500) == dict.fromkeys(
        uniform_sizes, 8
    )
