"""Track each site's budget spend without recounting a large site's labels on every run.

Label counts only grow, so a count that has reached the site's limit stays valid until the limit is
raised. These counts are cached in ``site_spend``. All other sites are recounted, which is cheap
because they were below their limit at the last count. Losing a cache entry to an interrupted run
only costs a recount.

The cache is stored inside the label table's directory, so overwriting the labels invalidates it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabtrail.sources.scratch import stage
from tabtrail.sources.warehouse import Warehouse
from tabtrail.topics.sites import TopicOptions, remaining_budget, with_classified_urls

SPEND_TABLE = "site_spend"


def get_spend_warehouse(warehouse: Warehouse) -> Warehouse:
    """Return the warehouse that stores the ``site_spend`` table."""
    return Warehouse(warehouse.spark, f"{warehouse.path('url_topics')}/_records")


def with_spend(
    warehouse: Warehouse, sites: DataFrame, labels: DataFrame, options: TopicOptions
) -> DataFrame:
    """Add ``classified_urls``: exact if the site has budget left, otherwise at least its limit.

    Counts are cached only when the label table is bucketed by site, as it is for streaming.
    """
    if not warehouse.bucket_count("url_topics"):
        return with_classified_urls(sites, labels)
    spend_warehouse = get_spend_warehouse(warehouse)
    is_exhausted = remaining_budget(options) == 0
    max_count = F.max("classified_urls").alias("classified_urls")
    cached_counts = (
        spend_warehouse.read_or_empty(SPEND_TABLE).groupBy("domain").agg(max_count)
    )
    exhausted_sites = sites.join(cached_counts, "domain").filter(is_exhausted)
    recounted = stage(
        with_classified_urls(sites.join(exhausted_sites, "domain", "left_anti"), labels)
    )
    if not recounted.filter(is_exhausted).isEmpty():
        spend_warehouse.append(SPEND_TABLE, recounted.filter(is_exhausted))
    return exhausted_sites.unionByName(recounted)
