"""Retry queue for pages that a labelling run could not label.

``label_queue`` holds pages on the ``llm`` route whose request failed due to an outage, with the
``error``, and pages on the ``model`` route whose site has no classifier yet. ``refused_pages``
holds pages that the model refused to label.

Failures neither consume nor release budget: a queued or refused page keeps its reservation in the
site's budget. Every other URL is therefore routed as if the failures had not happened.
"""

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabtrail.operators.joins import lookup_join
from tabtrail.sources.warehouse import Warehouse
from tabtrail.topics.batches import stage_pending_urls, with_routes
from tabtrail.topics.site_spend import with_spend
from tabtrail.topics.sites import (
    TopicOptions,
    filter_by_sites,
    site_llm_limit,
    with_row_counts,
)

QUEUE_TABLE = "label_queue"
REFUSED_TABLE = "refused_pages"

_PAGE_KEYS = ["domain", "url"]

_log = logging.getLogger(__name__)


def route_pending_pages(
    warehouse: Warehouse, visits: DataFrame, sites: DataFrame, options: TopicOptions
) -> DataFrame:
    """Return queue rows for the sites' visited or queued pages that aren't labelled or refused.

    A page already queued for the language model keeps its route and batch so that the retry sends
    the same request, unless the site's limit has since been lowered. All other pages are routed
    from scratch.
    """
    queue, refused = (
        _read_if_nonempty(warehouse, name) for name in (QUEUE_TABLE, REFUSED_TABLE)
    )
    candidates = visits.select(*_PAGE_KEYS, "title", "id")
    if queue is not None:
        candidates = candidates.union(
            filter_by_sites(queue, sites).select(*_PAGE_KEYS, "title", "first_id")
        )
    labels = warehouse.read_sites(
        "url_topics", filter_by_sites(candidates, sites)
    ).select(_PAGE_KEYS)
    refused_keys = [] if refused is None else [refused.select(_PAGE_KEYS)]
    pending = stage_pending_urls(
        candidates, reduce(DataFrame.union, refused_keys, labels), sites
    )
    pending_sites = filter_by_sites(sites, pending.select("domain").distinct())
    site_spend = with_spend(warehouse, pending_sites, labels, options)
    if queue is None:
        routed = with_routes(
            pending, _add_reserved_spend(site_spend, refused_keys), options
        )
        return routed.withColumn("error", F.lit(None).cast("string"))

    limits = sites.select("domain", site_llm_limit(options).alias("limit"))
    reservations = lookup_join(
        queue.filter("route = 'llm'"), limits, ["domain"], "inner"
    )
    reservations = reservations.filter("granted_limit <= limit").drop("limit")
    next_batch_no = reservations.agg(
        F.greatest(F.max("batch_no") + 1, F.lit(0))
    ).first()[0]
    retries = reservations.join(pending, _PAGE_KEYS, "left_semi")
    site_spend = _add_reserved_spend(
        site_spend, [*refused_keys, retries.select(_PAGE_KEYS)]
    )
    routed = with_routes(
        pending.join(reservations, _PAGE_KEYS, "left_anti"), site_spend, options
    )
    renumbered = routed.withColumn("batch_no", F.col("batch_no") + next_batch_no)
    return retries.unionByName(renumbered, allowMissingColumns=True)


def has_unanswered_pages(warehouse: Warehouse, sites: DataFrame) -> bool:
    """Return whether any page of the given ``sites`` is awaiting a retry after an outage."""
    queue = _read_if_nonempty(warehouse, QUEUE_TABLE)
    return (
        queue is not None
        and not filter_by_sites(queue.filter("route = 'llm'"), sites).isEmpty()
    )


def keep_only(warehouse: Warehouse, sites: DataFrame, pages: DataFrame) -> None:
    """Replace the queued rows for ``sites`` with ``pages``, leaving other sites' rows unchanged."""
    queue = _read_if_nonempty(warehouse, QUEUE_TABLE)
    if queue is not None and not filter_by_sites(queue, sites).isEmpty():
        other_site_pages = lookup_join(
            queue, sites.select("domain"), ["domain"], "left_anti"
        )
        warehouse.rewrite({QUEUE_TABLE: other_site_pages.unionByName(pages)})
    elif not pages.isEmpty():
        warehouse.append(QUEUE_TABLE, pages)


def record_refused_pages(warehouse: Warehouse, pages: DataFrame) -> None:
    """Record pages that the model refused, so that later runs do not resend them."""
    if count := pages.count():
        warehouse.append(REFUSED_TABLE, pages)
        _log.warning(
            "the model refused %d pages; see %s", count, warehouse.path(REFUSED_TABLE)
        )


def requeue_refused(warehouse: Warehouse) -> None:
    """Requeue refused pages as single-page requests. Use this after switching to a new model."""
    warehouse.finish_rewrite()
    queue = warehouse.read_or_empty(QUEUE_TABLE)
    # Negative batch numbers are otherwise unused. On a hash collision, the pages share a request.
    page_batch_no = -1 - F.shiftrightunsigned(F.xxhash64("url"), 1)
    refused = warehouse.read_or_empty(REFUSED_TABLE)
    requeued = refused.withColumns(
        {
            "route": F.lit("llm"),
            "batch_no": page_batch_no,
            "position": F.col("first_id"),
        }
    )
    other_pages = queue.join(refused, _PAGE_KEYS, "left_anti")
    warehouse.rewrite(
        {
            QUEUE_TABLE: other_pages.unionByName(requeued),
            REFUSED_TABLE: refused.limit(0),
        }
    )


def get_unlabelled_pages(warehouse: Warehouse) -> DataFrame:
    """Return each queued or refused page with its ``error`` and the reason it is unlabelled.

    ``status`` is ``unanswered`` (outage), ``waiting`` (no classifier yet) or ``refused``.
    """
    queue_status = F.when(F.col("route") == "llm", "unanswered").otherwise("waiting")
    queued, refused = (
        warehouse.read_or_empty(name).select(
            *_PAGE_KEYS, "title", status.alias("status"), "error"
        )
        for name, status in (
            (QUEUE_TABLE, queue_status),
            (REFUSED_TABLE, F.lit("refused")),
        )
    )
    return queued.union(refused)


def get_page_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return the outcome of every page processed by a labelling run.

    Labelled pages have ``topics`` and a ``status`` of ``llm`` or ``model``. The rest come from
    :func:`get_unlabelled_pages`. Label rows with a null ``label_source`` are excluded.
    """
    status = (
        F.when(F.col("label_source") == "model", "model")
        .otherwise("llm")
        .alias("status")
    )
    labelled = warehouse.read_or_empty("url_topics").filter(F.isnotnull("label_source"))
    return labelled.select(*_PAGE_KEYS, "title", status, "topics").unionByName(
        get_unlabelled_pages(warehouse), allowMissingColumns=True
    )


def _read_if_nonempty(warehouse: Warehouse, name: str) -> DataFrame | None:
    """Read a table, or return ``None`` if it is missing or empty.

    Most runs have no earlier failures, so this keeps retry handling out of their query plans.
    """
    if warehouse.exists(name) and not (df := warehouse.read(name)).isEmpty():
        return df
    return None


def _add_reserved_spend(site_spend: DataFrame, held: list[DataFrame]) -> DataFrame:
    """Add the number of pages holding a budget reservation to each site's ``classified_urls``."""
    if not held:
        return site_spend
    site_counts = with_row_counts(site_spend, held=reduce(DataFrame.union, held))
    return site_counts.withColumn(
        "classified_urls", F.col("classified_urls") + F.col("held")
    )
