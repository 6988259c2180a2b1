"""Streaming job that labels new URLs as visits arrive."""

from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tabtrail.sources.warehouse import Warehouse
from tabtrail.streaming.job import StreamJob
from tabtrail.topics.labelling import classify, drain_queue, get_sites_with_taxonomy
from tabtrail.topics.language_model import REPLIES_TABLE, LanguageModel
from tabtrail.topics.retry_queue import has_unanswered_pages
from tabtrail.topics.sites import TopicOptions

_MAX_BACKOFF_EXPONENT = 4


class UrlLabels(StreamJob):
    """Runs the resumable labelling job on each micro-batch.

    Budget usage and trained classifiers are stored in the warehouse, so they persist across
    batches and restarts, and replaying a batch is idempotent. Settings are reloaded for each
    batch.

    A batch still commits during a model outage: its pages go to the retry queue, which is drained
    on startup and by each later batch. The first startup buckets labels and replies by site, so a
    batch reads only the buckets for its own sites and for sites with queued pages.

    Spark triggers no batch unless a file arrives, so :meth:`attend` also polls the queue every
    ``retry_seconds``. While the model is down, the interval backs off exponentially, up to 16x.
    """

    source_table = "raw_history"
    source_columns = ("id", "domain", "url", "title")

    def __init__(
        self,
        warehouse: Warehouse,
        job_dir: str,
        model: LanguageModel,
        options: TopicOptions = TopicOptions(),
        retry_seconds: float = 60,
    ):
        super().__init__(warehouse.spark, job_dir)
        self.warehouse = warehouse
        self.model = model
        self.options = options
        self.retry_seconds = retry_seconds
        # Batches and retries run on different threads, and tables don't support concurrent writes.
        self._writing = Lock()

    def prepare(self) -> None:
        self.warehouse.finish_rewrite()
        for table_name in ("url_topics", REPLIES_TABLE):
            if not self.warehouse.bucket_count(table_name):
                self.warehouse.bucket_by_site(table_name)
        drain_queue(
            self.warehouse,
            self.warehouse.read("site_settings"),
            self.model,
            self.options,
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        with self._writing:
            settings = self.warehouse.read("site_settings")
            classify(self.warehouse, batch, settings, self.model, self.options)

    def attend(self, query: StreamingQuery) -> None:
        """Retry unanswered pages until the query terminates. Stop the query if a retry raises."""
        backoff_exponent = 0
        try:
            while not query.awaitTermination(self.retry_seconds * 2**backoff_exponent):
                backoff_exponent = (
                    0
                    if self._retry()
                    else min(backoff_exponent + 1, _MAX_BACKOFF_EXPONENT)
                )
        finally:
            query.stop()

    def read(self) -> DataFrame:
        return self.warehouse.read_or_empty("url_topics")

    def _retry(self) -> bool:
        """Retry any unanswered pages and return True if none remain."""
        with self._writing:
            settings = self.warehouse.read("site_settings")
            sites = get_sites_with_taxonomy(self.warehouse, settings)
            if not has_unanswered_pages(self.warehouse, sites):
                return True
            drain_queue(self.warehouse, settings, self.model, self.options)
            return not has_unanswered_pages(self.warehouse, sites)
