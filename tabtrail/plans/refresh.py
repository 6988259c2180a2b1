"""End-to-end refresh job: load visits, model topics, rebuild the fact table and run checks."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabtrail.plans.fact import FACT_TABLE, fact_model, with_all_labels
from tabtrail.plans.load_history import append_new_visits
from tabtrail.plans.quality import REPORT_TABLE, check_warehouse
from tabtrail.sources.warehouse import Sandbox, Warehouse
from tabtrail.topics.keyword_model import KEYWORD_MODEL
from tabtrail.topics.language_model import LanguageModel, RecordedModel
from tabtrail.topics.run import model_topics
from tabtrail.topics.sites import TopicOptions

_log = logging.getLogger(__name__)

# Metadata key for the maximum visit id before a refresh. Cleared when the refresh completes.
_ID_WATERMARK_KEY = "refresh"


class RefreshResult(NamedTuple):
    """The fact table and data quality report written by a refresh."""

    fact: DataFrame
    checks: DataFrame


def refresh_warehouse(
    warehouse: Warehouse,
    exports: DataFrame | str,
    settings: DataFrame | None = None,
    model: LanguageModel | None = None,
    labelling_model: LanguageModel | None = None,
    options: TopicOptions = TopicOptions(),
) -> RefreshResult:
    """Refresh a possibly empty warehouse from a DataFrame or directory of ``exports``.

    New visits are appended to the history. If ``model`` is given, topic modelling then runs on the
    updated history for the sites in ``settings`` (default: the ``site_settings`` table). The fact
    table is rebuilt with a timeline per account, :func:`all labels <with_all_labels>` of each URL,
    and an ``is_new`` flag on newly loaded visits. Failed checks are logged but don't fail the job.

    Each step reads its progress from the tables, so reruns and restarts never load a visit or
    label a URL twice. Visits loaded before an interruption are still flagged as new on restart.
    """
    if model is None and (settings is not None or labelling_model is not None):
        raise ValueError("topic modelling needs a model")
    if not warehouse.note(_ID_WATERMARK_KEY):
        max_id_df = warehouse.read_or_empty("raw_history").agg(
            F.zeroifnull(F.max("id"))
        )
        warehouse.set_note(_ID_WATERMARK_KEY, str(max_id_df.first()[0]))
    id_watermark = int(warehouse.note(_ID_WATERMARK_KEY))
    append_new_visits(warehouse, exports)
    if model is not None:
        site_settings = (
            warehouse.read("site_settings") if settings is None else settings
        )
        model_topics(warehouse, site_settings, model, labelling_model, options)

    visits = fact_model(warehouse.read("raw_history"), ["account_id"])
    visits = visits.withColumn("is_new", F.col("id") > id_watermark)
    labels = warehouse.read_or_empty("url_topics")
    fact = warehouse.replace(FACT_TABLE, with_all_labels(visits, labels))

    check_results = warehouse.replace(REPORT_TABLE, check_warehouse(warehouse))
    if failed_count := check_results.filter("NOT passed").count():
        _log.warning(
            "%d data checks failed; see %s", failed_count, warehouse.path(REPORT_TABLE)
        )
    warehouse.set_note(_ID_WATERMARK_KEY, "")
    return RefreshResult(fact, check_results)


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh offline with recorded LLM responses and keyword labels; return the fact table."""
    warehouse = Sandbox(spark, data_dir)
    exports = warehouse.read("browser_exports")
    settings = warehouse.read("site_settings")
    recorded_model = RecordedModel(warehouse.read("llm_calls"))
    return refresh_warehouse(
        warehouse, exports, settings, recorded_model, KEYWORD_MODEL
    ).fact
