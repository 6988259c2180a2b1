"""Full rebuild of the staging models and the fact table."""

from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import nullcontext
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabtrail.plans import staging
from tabtrail.plans.fact import (
    FACT_TABLE,
    fact_from_staging,
    build_fact_sql,
    with_topic_columns,
)
from tabtrail.sources import catalog
from tabtrail.sources.scratch import new_scratch_path
from tabtrail.sources.warehouse import Warehouse

# Model name -> (key column, 20-minute session ID column or None).
MODELS = {
    staging.SESSIONS_TABLE: ("id", "session_id_20_min"),
    staging.TIMES_TABLE: ("id", None),
    staging.URLS_TABLE: ("url", None),
    FACT_TABLE: ("id", "session_id"),
}

Materializer = Callable[[str, Callable[[], DataFrame]], DataFrame]


def rebuild_models(
    source: Warehouse,
    source_table: str,
    target_root: str,
    views: Collection[str] = (),
    timelines: Sequence[str] = (),
    topic_columns: Mapping[str, str] | None = None,
    database: str | None = None,
) -> dict[str, DataFrame]:
    """Fully rebuild every model, staging models first, and return them keyed by name.

    Each model is materialized as a table under ``target_root``, or registered as a temporary view
    if it is listed in ``views``. ``topic_columns`` adds a label column to the fact table for each
    ``name: domain`` pair.

    If a previous build exists, tables are first written to a temporary location, so a failed build
    leaves the existing tables unchanged and can be rerun. :mod:`tabtrail.plans.release` avoids
    the extra copy and never exposes a partially written table to readers.

    If ``database`` is set, the models are also published to the catalog, where they persist across
    Spark sessions. Only the fact table, without topic columns, can be published as a view.
    """
    if unknown := set(views) - set(MODELS):
        raise ValueError(f"no such model: {', '.join(sorted(unknown))}")
    if database and views and (set(views) != {FACT_TABLE} or topic_columns):
        raise ValueError(
            "only the fact table without topic columns can be a view in a database"
        )
    target = Warehouse(source.spark, target_root)
    history = source.read(source_table)
    tables = [name for name in MODELS if name not in views]

    def build_all(materialize_table: Materializer) -> dict[str, DataFrame]:
        def materialize(name: str, rows: Callable[[], DataFrame]) -> DataFrame:
            return rows() if name in views else materialize_table(name, rows)

        def with_topics(fact: DataFrame) -> DataFrame:
            return with_topic_columns(
                fact, source.read_or_empty("url_topics"), topic_columns
            )

        return build_in_order(
            history, materialize, timelines, with_topics if topic_columns else None
        )

    is_rebuild = any(map(target.exists, tables))
    with target.rewriting(tables) if is_rebuild else nullcontext(target) as destination:
        models = build_all(lambda name, rows: destination.replace(name, rows()))
    if is_rebuild:
        models = build_all(lambda name, _: target.read(name))

    for name in tables if database else ():
        catalog.publish(target, name, database)
    if database and views:
        return models | {
            FACT_TABLE: _publish_fact_view(source, source_table, database, timelines)
        }
    for name in views:
        models[name].createOrReplaceTempView(name)
    return models


def build_in_order(
    history: DataFrame,
    materialize: Materializer,
    timelines: Sequence[str] = (),
    enrich: Callable[[DataFrame], DataFrame] | None = None,
) -> dict[str, DataFrame]:
    """Build the staging models, then the fact table, and return them keyed by name.

    ``materialize`` receives each model's name and a function that builds its DataFrame, and returns
    the DataFrame that downstream models read. ``enrich`` optionally transforms the fact table.
    """

    def build_fact() -> DataFrame:
        fact = fact_from_staging(history, sessions, times, urls, timelines)
        return enrich(fact) if enrich else fact

    sessions = materialize(
        staging.SESSIONS_TABLE, lambda: staging.build_sessions_model(history, timelines)
    )
    times = materialize(staging.TIMES_TABLE, lambda: staging.build_times_model(history))
    urls = materialize(staging.URLS_TABLE, lambda: staging.build_urls_model(history))
    return dict(
        zip(MODELS, (sessions, times, urls, materialize(FACT_TABLE, build_fact)))
    )


def compute_model_stats(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, column, distinct key, null key and distinct session ID counts per model."""
    return reduce(
        DataFrame.unionByName, (_measure(name, df) for name, df in models.items())
    )


def build_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the three staging tables and the fact table, and return their statistics."""
    target_root = new_scratch_path(spark, "models")
    return compute_model_stats(
        rebuild_models(Warehouse(spark, data_dir), "raw_history", target_root)
    )


def _publish_fact_view(
    source: Warehouse, source_table: str, database: str, timelines: Sequence[str]
) -> DataFrame:
    history_table = source.catalog_tables.get(source_table)
    if history_table is None:
        catalog.publish(source, source_table, database)
        history_table = catalog.quoted(database, source_table)
    *staging_tables, view = (catalog.quoted(database, name) for name in MODELS)
    catalog.unpublish(source, FACT_TABLE, database)
    source.spark.sql(
        f"CREATE VIEW {view} AS {build_fact_sql(history_table, *staging_tables, timelines)}"
    )
    return source.spark.table(view)


def _measure(name: str, rows: DataFrame) -> DataFrame:
    key_col, session_col = MODELS[name]
    return rows.select(
        F.lit(name).alias("model"),
        F.count("*").alias("row_count"),
        F.lit(len(rows.columns)).cast("bigint").alias("column_count"),
        F.count_distinct(key_col).alias("distinct_keys"),
        F.count_if(F.isnull(key_col)).alias("null_keys"),
        (
            F.count_distinct(session_col) if session_col else F.lit(None).cast("bigint")
        ).alias("sessions"),
    )
