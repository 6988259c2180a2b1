"""Call a paid language model from Spark without repeating calls under lazy evaluation.

Every action on an unmaterialized plan would call the model again. Prompts are therefore sent in
chunks ("waves") and the replies persisted to a table. Downstream code reads only stored replies,
and only prompts without one are sent.
"""

import math
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabtrail.operators.joins import lookup_join, prefilter_by_keys
from tabtrail.operators.layout import (
    register_pickle_by_value,
    get_shuffle_partitions,
    get_task_slots,
)
from tabtrail.sources.scratch import stage, stage_partitions
from tabtrail.sources.warehouse import Warehouse

REPLIES_TABLE = "model_replies"

_CALL_KEYS = ["stage", "domain", "batch_no"]
_OUTCOME_FIELDS = {"reply": pa.string(), "error": pa.string(), "refused": pa.bool_()}

# A task assumes a model outage after this many consecutive calls exhaust their retries.
_OUTAGE_FAILURE_THRESHOLD = 3


class LanguageModel(Protocol):
    """Interface for answering prompts, in chunks of about ``wave_size`` or all at once if None."""

    name: str
    wave_size: int | None

    def answer(self, requests: DataFrame) -> DataFrame:
        """Replace each request's ``prompt`` with a ``reply``, or an ``error`` if the call fails.

        ``refused`` marks a non-retryable error caused by the prompt itself.
        """


@dataclass(frozen=True)
class TextModel:
    """Runs a user-supplied text completion function inside Spark tasks.

    Stored replies are reused only for the same ``name``. Concurrency is capped at ``tasks`` times
    ``calls_per_task``; set these to stay within a rate limit. Replies are persisted roughly every
    ``wave_size`` calls, which bounds the work lost to an interruption. Unless ``tasks`` is set,
    a wave uses no more tasks than the cluster has task slots.

    A call that raises is tried up to ``attempts`` times, with exponential backoff starting at
    ``backoff_seconds``. During an outage, a task tries each prompt only once until a call
    succeeds. Exceptions listed in ``refusals`` and non-string replies are attributed to the prompt
    itself and are not retried.
    """

    complete: Callable[[str], str]
    name: str
    tasks: int | None = None
    calls_per_task: int = 1
    wave_size: int | None = 5_000
    attempts: int = 3
    backoff_seconds: float = 1.0
    refusals: tuple[type[Exception], ...] = (ValueError, TypeError)

    def answer(self, requests: DataFrame) -> DataFrame:
        register_pickle_by_value()
        calls_per_task = self.calls_per_task
        call_model = _ModelCaller(
            self.complete, self.attempts, self.backoff_seconds, self.refusals
        )

        def answer_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with ThreadPoolExecutor(calls_per_task) as pool:
                map_func = pool.map if calls_per_task > 1 else map
                for batch in batches:
                    prompts = batch["prompt"].to_pylist()
                    outcomes = list(map_func(call_model, prompts))
                    output_batch = batch.drop_columns("prompt")
                    for index, (name, arrow_type) in enumerate(_OUTCOME_FIELDS.items()):
                        values = pa.array(
                            [outcome[index] for outcome in outcomes], arrow_type
                        )
                        output_batch = output_batch.append_column(name, values)
                    yield output_batch

        schema = (
            requests.drop("prompt").schema.add("reply", "string").add("error", "string")
        )
        default_tasks = get_shuffle_partitions(requests)
        if self.wave_size is not None:
            default_tasks = min(default_tasks, get_task_slots(requests))
        # Hash the id, or Spark drops the repartition as redundant and coalesces the partitions.
        repartitioned = requests.repartition(
            self.tasks or default_tasks, F.xxhash64("prompt_id")
        )
        return repartitioned.mapInArrow(
            answer_batches, schema.add("refused", "boolean")
        )


@dataclass(frozen=True)
class RecordedModel:
    """Replays a call log: a request gets the first reply logged for its stage, site and batch."""

    calls: DataFrame
    name: str = "recorded"
    wave_size: int | None = None

    def answer(self, requests: DataFrame) -> DataFrame:
        # Refinement uses a single request per site, so ignore its logged batch number.
        calls = self.calls.withColumn(
            "batch_no", F.expr("if(stage = 'refine', 0, batch_no)")
        )
        first_replies = calls.groupBy(_CALL_KEYS).agg(
            F.min_by("reply", "call_id").alias("reply")
        )
        results = requests.drop("prompt").join(first_replies, _CALL_KEYS, "left")
        error = F.when(F.isnull("reply"), "no reply was logged")
        return results.withColumns({"error": error, "refused": F.lit(False)})


def query_model(
    warehouse: Warehouse,
    requests: DataFrame,
    model: LanguageModel,
    usable: Callable[[Column], Column] = F.isnotnull,
    cache_scope: str = "",
) -> DataFrame:
    """Replace each request's ``prompt`` with its stored ``reply`` or its latest ``error``.

    ``refused`` indicates whether the prompt caused the error. Requests must also have the
    ``stage``, ``domain`` and ``batch_no`` to record the call under. Identical prompts are
    deduplicated and billed once per ``cache_scope``. A prompt with no ``usable`` reply is retried
    on every run, and falls back to any stored reply until then.
    """
    cache_namespace = f"{model.name}\t{cache_scope}" if cache_scope else model.name
    prompt_id = F.sha2(F.concat(F.lit(f"{cache_namespace}\n"), "prompt"), 256)
    requests = stage(requests.withColumn("prompt_id", prompt_id))
    request_count = requests.count()

    def read_stored_replies() -> DataFrame:
        site_replies = warehouse.read_sites(REPLIES_TABLE, requests)
        relevant_replies = prefilter_by_keys(
            site_replies, requests, ["prompt_id"], request_count
        )
        usable_reply = F.min(F.when(usable(F.col("reply")), F.col("reply")))
        latest_failure = F.when(
            F.count("reply") == 0, F.max(F.struct("asked_at", "error", "refused"))
        )
        return relevant_replies.groupBy("prompt_id").agg(
            usable_reply.isNotNull().alias("settled"),
            F.coalesce(usable_reply, F.min("reply")).alias("reply"),
            latest_failure["error"].alias("error"),
            latest_failure["refused"].eqNullSafe(True).alias("refused"),
        )

    unanswered = (
        requests.select("prompt_id", *_CALL_KEYS, "prompt")
        .dropDuplicates(["prompt_id"])
        .join(read_stored_replies().filter("settled"), "prompt_id", "left_anti")
    )
    for wave in _split_into_waves(unanswered, request_count, model.wave_size):
        outcomes = model.answer(wave).withColumn("asked_at", F.current_timestamp())
        warehouse.append(REPLIES_TABLE, outcomes, commit_each_task=True)
    results = lookup_join(
        requests.drop("prompt"), read_stored_replies(), ["prompt_id"], "left"
    )
    return results.drop("prompt_id", "settled")


def complete_prompts(
    warehouse: Warehouse, prompts: DataFrame, model: LanguageModel
) -> DataFrame:
    """Query the model for each distinct non-null ``prompt``, returning one outcome row for each."""
    requests = prompts.groupBy("prompt").agg(
        F.count("*").alias("requests"),
        F.col("prompt").alias("asked"),
        F.lit("complete").alias("stage"),
        F.lit(None).cast("string").alias("domain"),
        F.lit(None).cast("bigint").alias("batch_no"),
    )
    return query_model(warehouse, requests.filter(F.isnotnull("prompt")), model).select(
        F.col("asked").alias("prompt"),
        "requests",
        "reply",
        F.isnull("reply").alias("failed"),
        "error",
    )


def _split_into_waves(
    requests: DataFrame, count_upper_bound: int, wave_size: int | None
) -> Iterator[DataFrame]:
    """Yield chunks of about ``wave_size`` requests, staged so each reads only its own partition."""
    if wave_size is None or count_upper_bound <= wave_size:
        yield requests
    elif num_waves := math.ceil(requests.count() / wave_size):
        wave_id = F.pmod(F.xxhash64("prompt_id", F.lit("wave")), F.lit(num_waves))
        yield from stage_partitions(requests.withColumn("wave", wave_id), "wave")


@dataclass
class _ModelCaller:
    """Calls the model with retries for one task. An exception fails only the call that raised."""

    complete: Callable[[str], str]
    attempts: int
    first_pause: float
    refusals: tuple[type[Exception], ...]
    failures_in_a_row: int = 0

    def __call__(self, prompt: str) -> tuple[str | None, str | None, bool]:
        in_outage = self.failures_in_a_row >= _OUTAGE_FAILURE_THRESHOLD
        reply, error, refused = self._once(prompt)
        for retry in range(0 if in_outage else self.attempts - 1):
            if error is None or refused:
                break
            time.sleep(self.first_pause * 2**retry)
            reply, error, refused = self._once(prompt)
        self.failures_in_a_row = (
            0 if error is None or refused else self.failures_in_a_row + 1
        )
        return reply, error, refused

    def _once(self, prompt: str) -> tuple[str | None, str | None, bool]:
        try:
            reply = self.complete(prompt)
        except Exception as error:
            message = _sanitize_surrogates(f"{type(error).__name__}: {error}")
            return None, message, isinstance(error, self.refusals)
        if not isinstance(reply, str):
            return (
                None,
                f"the model returned {type(reply).__name__} instead of text",
                True,
            )
        return _sanitize_surrogates(reply), None, False


def _sanitize_surrogates(text: str) -> str:
    """Replace lone surrogates, which can't be encoded as UTF-8, with ``?``."""
    return text.encode("utf-8", "replace").decode("utf-8")
