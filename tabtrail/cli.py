"""Command-line interface for the jobs. A warehouse is a folder of <name>.parquet tables."""

import argparse
import pkgutil
from collections.abc import Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tabtrail.plans import (
    build,
    dashboard,
    erasure,
    load_history,
    parse_exports,
    quality,
    refresh,
)
from tabtrail.plans.dashboard_feed import refresh_dashboard_topics
from tabtrail.plans.fact import FACT_TABLE
from tabtrail.plans.release import ReleaseManager
from tabtrail.schemas import TABLE_SCHEMAS
from tabtrail.session import build_session
from tabtrail.sources.activity_html import VideoMarkup
from tabtrail.sources.warehouse import Warehouse
from tabtrail.streaming.exports import DailyChannelWatches, ExportedVisits
from tabtrail.streaming.labelling import UrlLabels
from tabtrail.streaming.sessions import AccountSessions
from tabtrail.streaming.traffic import HourlySiteVisits, TopicTrends
from tabtrail.topics import retry_queue
from tabtrail.topics.labelling import drain_queue
from tabtrail.topics.language_model import TextModel
from tabtrail.topics.migration import migrate_taxonomies
from tabtrail.topics.run import model_topics
from tabtrail.topics.sites import TopicOptions


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    return args.run(spark or build_session(args.master), args) or 0


def _to_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert a folder of export files to CSV."""
    if args.kind == "browser":
        parse_exports.browser_folder_to_csv(spark, args.exports, args.output)
    elif args.kind == "video":
        parse_exports.video_folder_to_csv(
            spark, args.exports, args.output, args.video_site
        )
    else:
        parse_exports.analytics_folder_to_csv(spark, args.exports, args.output)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load visits: overwrite the history from CSV or JSON files, or append new visits from JSON."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.kind == "csv":
        load_history.load_csv_folder(warehouse, args.files)
    elif args.kind == "json":
        load_history.load_export_folder(warehouse, args.files)
    else:
        load_history.append_new_visits(warehouse, args.files)


def _build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the staging tables and the fact table."""
    models = build.rebuild_models(
        Warehouse(spark, args.warehouse, _parse_key_value_pairs(args.catalog_table)),
        args.source_table,
        args.target or args.warehouse,
        views=[FACT_TABLE] if args.fact_view else [],
        timelines=["account_id"] if args.per_account else [],
        topic_columns=_parse_key_value_pairs(args.topic_column),
        database=args.database or ("default" if args.fact_view else None),
    )
    build.compute_model_stats(models).show(truncate=False)


def _check(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the data quality checks, save the report, and exit with 1 if any check fails."""
    warehouse = Warehouse(spark, args.warehouse)
    report = quality.check_warehouse(warehouse)
    return _report_failures(warehouse.replace(quality.REPORT_TABLE, report))


def _refresh(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load new JSON exports, model topics if --model is set, rebuild the facts and run checks."""
    warehouse = Warehouse(spark, args.warehouse)
    exports = args.exports
    model = _build_text_model(args) if args.model or args.sites else None
    settings = _get_site_settings(warehouse, args) if model else None
    result = refresh.refresh_warehouse(
        warehouse, exports, settings, model, options=_build_topic_options(args)
    )
    return _report_failures(result.checks)


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the fact view and the topic summary over two catalog tables."""
    timeline_keys = ["account_id"] if args.per_account else []
    print(
        dashboard.publish_dashboard(
            spark, args.history, args.labels, args.database, timeline_keys
        )
    )


def _topics(spark: SparkSession, args: argparse.Namespace) -> None:
    """Discover, refine and assign topics for the given sites, or those in site_settings."""
    warehouse = Warehouse(
        spark, args.warehouse, _parse_key_value_pairs(args.catalog_table)
    )
    job_args = (
        _get_site_settings(warehouse, args),
        _build_text_model(args),
        None,
        _build_topic_options(args),
    )
    if args.summary_view:
        refresh_dashboard_topics(warehouse, args.summary_view, *job_args).show(
            truncate=False
        )
    else:
        model_topics(warehouse, *job_args).show(truncate=False)


def _retry(spark: SparkSession, args: argparse.Namespace) -> int:
    """Label the pages in the retry queue, and exit with 1 if any remain unanswered."""
    warehouse = Warehouse(
        spark, args.warehouse, _parse_key_value_pairs(args.catalog_table)
    )
    model = _build_text_model(args)
    if args.refused_too:
        retry_queue.requeue_refused(warehouse)
    drain_queue(
        warehouse,
        _get_site_settings(warehouse, args),
        model,
        _build_topic_options(args),
    )
    unlabelled = retry_queue.get_unlabelled_pages(warehouse)
    unlabelled.groupBy("domain", "status").count().show(truncate=False)
    return 0 if unlabelled.filter("status = 'unanswered'").isEmpty() else 1


def _migrate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rerun taxonomy refinement and relabel outdated URLs. Pass the same name to resume."""
    warehouse = Warehouse(
        spark, args.warehouse, _parse_key_value_pairs(args.catalog_table)
    )
    job_args = (
        _get_site_settings(warehouse, args),
        _build_text_model(args),
        None,
        _build_topic_options(args),
    )
    changes = migrate_taxonomies(warehouse, args.name, *job_args)
    changes.groupBy("domain", "reason", "error").count().show(truncate=False)


def _release(spark: SparkSession, args: argparse.Namespace) -> int:
    """Build the models in a database, and publish them only if their checks pass."""
    warehouse = Warehouse(
        spark, args.warehouse, _parse_key_value_pairs(args.catalog_table)
    )
    history = warehouse.read("raw_history")
    labels = warehouse.read_or_empty("url_topics")
    attempt = ReleaseManager(spark, args.database).publish(
        {"raw_history": history, "url_topics": labels},
        quality.DECLARED_CHECKS if args.check_labels else quality.MODEL_CHECKS,
        ["account_id"] if args.per_account else [],
    )
    print(attempt)
    return 0 if attempt.outcome == "published" else 1


def _roll_back(spark: SparkSession, args: argparse.Namespace) -> None:
    """Roll back to a previously published release attempt."""
    ReleaseManager(spark, args.database).roll_back(args.attempt)


def _erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Permanently delete accounts inactive since a date, and the pages only they visited."""
    catalog_tables = _parse_key_value_pairs(args.catalog_table)
    warehouse = Warehouse(
        spark, args.warehouse, catalog_tables, writable=catalog_tables
    )
    report = erasure.erase_dormant_accounts(warehouse, args.dormant_since)
    report.groupBy("table_name").sum("rows_deleted", "rows_changed").show(
        truncate=False
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a query, such as reports.habits.url_revisits, and save the result under its name."""
    query = pkgutil.resolve_name(f"tabtrail.{args.name}")
    target = Warehouse(spark, args.target or args.warehouse)
    target.replace(query.__name__, query(spark, args.warehouse)).show()


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update a table from the files that arrive in a folder."""
    warehouse = Warehouse(spark, args.warehouse)
    job = _STREAMS[args.kind](warehouse, f"{warehouse.root}/streams/{args.kind}", args)
    job.attend(
        job.start(args.inbox, args.files_per_batch, args.every, args.export_files)
    )
    job.read().show()


_STREAMS = {
    "visits": lambda warehouse, folder, args: ExportedVisits(warehouse.spark, folder),
    "watches": lambda warehouse, folder, args: DailyChannelWatches(
        warehouse.spark, folder, args.video_site
    ),
    "sessions": lambda warehouse, folder, args: AccountSessions(
        warehouse.spark, folder
    ),
    "hourly": lambda warehouse, folder, args: HourlySiteVisits(warehouse.spark, folder),
    "trends": lambda warehouse, folder, args: TopicTrends(
        warehouse.spark, folder, warehouse.read("url_topics")
    ),
    "labels": lambda warehouse, folder, args: UrlLabels(
        warehouse, folder, _build_text_model(args)
    ),
}


def _parse_key_value_pairs(pairs: Sequence[str]) -> dict[str, str]:
    return dict(pair.split("=", 1) for pair in pairs)


def _report_failures(report: DataFrame) -> int:
    failed_checks = report.filter("NOT passed")
    failed_checks.show(truncate=False)
    return 0 if failed_checks.isEmpty() else 1


def _build_topic_options(args: argparse.Namespace) -> TopicOptions:
    return TopicOptions(
        **{name: getattr(args, name) for name in asdict(TopicOptions())}
    )


def _build_text_model(args: argparse.Namespace) -> TextModel:
    if not args.model:
        raise SystemExit("this job needs --model")
    completion_fn = pkgutil.resolve_name(args.model)
    return TextModel(
        completion_fn, args.model, args.tasks, args.calls_per_task, args.wave_size
    )


def _get_site_settings(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    if not args.sites:
        return warehouse.read("site_settings")
    settings = (args.llm_limit, args.sample_limit, args.scrolling_urls)
    rows = [(site, *settings) for site in set(args.sites)]
    return warehouse.spark.createDataFrame(rows, TABLE_SCHEMAS["site_settings"])


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("tabtrail", description=__doc__)
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name, handler, kinds, *positionals, parents=()
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        if kinds:
            subparser.add_argument("kind", choices=kinds)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    video_opts, model_opts, source_opts, target_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    video_opts.add_argument(
        "--video-site",
        type=VideoMarkup.of_site,
        default=VideoMarkup(),
        help="its address",
    )
    model_opts.add_argument(
        "--model", help="module:function that takes a prompt and returns the reply"
    )
    model_opts.add_argument(
        "--tasks", type=int, help="tasks that call the model at once"
    )
    model_opts.add_argument("--calls-per-task", type=int, default=1)
    model_opts.add_argument(
        "--wave-size", type=int, default=TextModel.wave_size, help="calls between saves"
    )
    source_opts.add_argument(
        "--catalog-table",
        action="append",
        default=[],
        metavar="NAME=DATABASE.TABLE",
        help="a table, such as raw_history or url_topics, that lives in the catalog",
    )
    target_opts.add_argument(
        "--target", help="warehouse to write to, if not the one read"
    )

    kinds = ["browser", "video", "analytics"]
    add_command("to-csv", _to_csv, kinds, "exports", "output", parents=[video_opts])
    add_command("load", _load, ["csv", "json", "new-json"], "files", "warehouse")
    add_command("check", _check, None, "warehouse")
    add_command("query", _query, None, "name", "warehouse", parents=[target_opts])

    build_cmd = add_command(
        "build", _build, None, "warehouse", parents=[source_opts, target_opts]
    )
    build_cmd.add_argument("--source-table", default="raw_history")
    build_cmd.add_argument(
        "--per-account", action="store_true", help="one timeline for each account"
    )
    build_cmd.add_argument(
        "--topic-column", action="append", default=[], metavar="NAME=SITE"
    )
    build_cmd.add_argument(
        "--database", help="catalog database to publish the models in"
    )
    build_cmd.add_argument(
        "--fact-view", action="store_true", help="publish the facts as a view"
    )

    publish_cmd = add_command(
        "publish", _publish, None, "history", "labels", "database"
    )
    publish_cmd.add_argument(
        "--per-account", action="store_true", help="one timeline for each account"
    )

    release_cmd = add_command(
        "release", _release, None, "warehouse", "database", parents=[source_opts]
    )
    release_cmd.add_argument(
        "--per-account", action="store_true", help="one timeline for each account"
    )
    release_cmd.add_argument(
        "--check-labels", action="store_true", help="let label checks block too"
    )
    add_command("roll-back", _roll_back, None, "database").add_argument(
        "attempt", type=int
    )

    erase_cmd = add_command("erase", _erase, None, "warehouse", parents=[source_opts])
    erase_cmd.add_argument(
        "--dormant-since", type=date.fromisoformat, required=True, metavar="DATE"
    )

    topic_opts = argparse.ArgumentParser(add_help=False, parents=[model_opts])
    topic_opts.add_argument("--sites", nargs="+")
    topic_opts.add_argument(
        "--llm-limit", type=int, help="URLs that the model may label per site"
    )
    topic_opts.add_argument(
        "--sample-limit", type=int, help="visits that discovery reads per site"
    )
    topic_opts.add_argument(
        "--scrolling-urls", help="comma-separated texts that mark feed URLs"
    )
    for name, default in asdict(TopicOptions()).items():
        topic_opts.add_argument(
            f"--{name.replace('_', '-')}", type=int, default=default
        )
    topics_cmd = add_command(
        "topics", _topics, None, "warehouse", parents=[source_opts, topic_opts]
    )
    topics_cmd.add_argument(
        "--summary-view", help="report what this published view has gained"
    )
    retry_cmd = add_command(
        "retry", _retry, None, "warehouse", parents=[source_opts, topic_opts]
    )
    retry_cmd.add_argument(
        "--refused-too", action="store_true", help="ask again about refused pages"
    )
    add_command(
        "migrate",
        _migrate,
        None,
        "name",
        "warehouse",
        parents=[source_opts, topic_opts],
    )
    add_command("refresh", _refresh, None, "exports", "warehouse", parents=[topic_opts])

    stream_cmd = add_command(
        "stream",
        _stream,
        _STREAMS,
        "inbox",
        "warehouse",
        parents=[video_opts, model_opts],
    )
    stream_cmd.add_argument(
        "--every", help='such as "1 minute"; without it, stop when caught up'
    )
    stream_cmd.add_argument("--files-per-batch", type=int, default=1_000)
    stream_cmd.add_argument(
        "--export-files",
        action="store_true",
        help="the inbox holds JSON or HTML, not Parquet",
    )
    return parser
