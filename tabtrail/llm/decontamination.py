"""Detect and remove benchmark contamination in training documents."""

import math
import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabtrail.llm.batches import apply_to_texts, iter_batch_slices
from tabtrail.llm.corpus import (
    ROW_KEY,
    to_utf8_bytes,
    row_key,
    to_valid_text,
    with_fields,
    join_on_row_key,
)
from tabtrail.llm.spans import (
    SPANS_SCHEMA,
    merge_spans,
    remove_text_spans,
    total_length,
)
from tabtrail.llm.suffix_automaton import SuffixAutomaton
from tabtrail.llm.window_routing import find_candidate_partitions
from tabtrail.llm.words import WORD_PATTERN, folded_words
from tabtrail.operators.joins import lookup_join, unique_column_name
from tabtrail.operators.layout import (
    replicate_per_share,
    register_pickle_by_value,
    repartition_by_hash,
)
from tabtrail.sources.scratch import stage

_MATCH_FIELDS = {
    "hit_words": SPANS_SCHEMA,
    "hit_bytes": SPANS_SCHEMA,
    "item_ids": "array<string>",
}
_MATCH_SCHEMA = ", ".join(
    ["n_words long", *(f"{name} {dtype}" for name, dtype in _MATCH_FIELDS.items())]
)
_WORD_BYTES_PATTERN = re.compile(WORD_PATTERN.encode())

# Approximate limit on the text that one task searches against one partition of a large benchmark.
_SHARE_BYTES = 32 << 20


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for flagging a document as contaminated by benchmark items.

    A match must span at least ``window_words`` words, or the whole of a shorter item. A document is
    contaminated if matches cover at least ``coverage_percent`` of its words.

    ``automaton_words`` limits the benchmark words per automaton and doesn't affect results. Each
    word uses under 1 KB in the task that builds the automaton, and under 100 bytes in search tasks.
    A benchmark within the limit is searched in a single pass. A larger one is partitioned, and each
    partition receives only the documents that share a window with it. This takes three corpus
    scans, one of them in Python, regardless of the number of partitions.
    """

    window_words: int = 13
    coverage_percent: float = 5
    automaton_words: int = 200_000

    def __post_init__(self):
        if not 1 <= self.window_words <= self.automaton_words // 8:
            raise ValueError(
                "window_words must be from 1 to an eighth of automaton_words"
            )


def with_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule | None = None
) -> DataFrame:
    """Annotate each document with its overlap with ``benchmark`` (``item_id`` and ``text``).

    Words are runs of ASCII letters, digits and characters from other scripts, with A-Z lowercased.
    The new columns are ``n_words``; ``hit_words`` and ``hit_bytes``, the maximal matched spans
    (byte spans extend to the next word); ``n_hit``, the number of matched words; ``item_ids``,
    sorted as strings; and ``contaminated``.

    A text without words is never contaminated, and an item without words matches nothing. Duplicate
    item ids are reported once. Items with a null id still match but are omitted from ``item_ids``.
    """
    return _apply_match_results(
        docs, benchmark, rule or ContaminationRule(), with_fields
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule | None = None
) -> DataFrame:
    """Drop contaminated documents and remove matched spans from the ``text`` of the rest.

    Documents without a match, including those with null text, are unchanged. See
    :func:`with_contamination`.
    """

    def remove_contamination(df: DataFrame, result: Column) -> DataFrame:
        retained_df = df.where(~result["contaminated"])
        return retained_df.withColumn(
            "text", remove_text_spans(F.col("text"), result["hit_bytes"])
        )

    return _apply_match_results(
        docs, benchmark, rule or ContaminationRule(), remove_contamination
    )


def drop_contaminated_remnants(
    docs: DataFrame,
    original_docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule | None = None,
) -> DataFrame:
    """Drop documents that are shorter than a contaminated original with the same ``doc_id``.

    Cleaning can remove a benchmark item but leave its answer. Rows with a null id or text are kept.
    """
    annotated_df = with_contamination(
        original_docs.select("doc_id", "text"), benchmark, rule
    )
    id_col = unique_column_name(docs, "uncut_id")
    size_col = unique_column_name(docs, "uncut_bytes")
    contaminated_df = annotated_df.where("contaminated").select(
        "doc_id", F.octet_length("text")
    )
    is_remnant = (F.col("doc_id") == F.col(id_col)) & (
        F.octet_length("text") < F.col(size_col)
    )
    return docs.join(
        stage(contaminated_df.toDF(id_col, size_col)), is_remnant, "left_anti"
    )


def _apply_match_results(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule,
    transform_fn: Callable[[DataFrame, Column], DataFrame],
) -> DataFrame:
    """Return ``transform_fn(docs, result)``, where ``result`` is a struct of all items' matches."""
    chunks, num_partitions = _partition_benchmark(benchmark, rule)
    hits_col = unique_column_name(docs, "hits")
    if num_partitions == 1:
        docs = docs.withColumn(
            hits_col, _search_single_automaton(chunks, rule.window_words)
        )
        hits, n_words = F.array(hits_col), F.col(hits_col)["n_words"]
    else:
        hits_df = _search_partitioned_benchmark(
            docs, stage(chunks), num_partitions, rule.window_words
        )
        docs = join_on_row_key(docs, hits_df.toDF(*ROW_KEY, hits_col))
        hits = F.coalesce(hits_col, F.array())
        n_words = F.regexp_count(to_valid_text(), F.lit(WORD_PATTERN)).cast("long")

    matches = {field: F.flatten(hits[field]) for field in _MATCH_FIELDS}
    n_hit = total_length(merge_spans(matches["hit_words"]))
    result = F.struct(
        n_words.alias("n_words"),
        merge_spans(matches["hit_words"]).alias("hit_words"),
        merge_spans(matches["hit_bytes"]).alias("hit_bytes"),
        n_hit.alias("n_hit"),
        F.sort_array(F.array_distinct(matches["item_ids"])).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= rule.coverage_percent * n_words)).alias(
            "contaminated"
        ),
    )
    return transform_fn(docs, result).drop(hits_col)


def _partition_benchmark(
    benchmark: DataFrame, rule: ContaminationRule
) -> tuple[DataFrame, int]:
    """Return item chunks, each assigned a ``part`` that fits one automaton, and the partition count.

    Chunks of a long item overlap by ``window_words - 1`` words, so each window falls within a chunk.
    """
    overlap = rule.window_words - 1
    stride = rule.automaton_words // 64 + 1
    items = benchmark.select(
        F.col("item_id").cast("string"),
        F.regexp_extract_all(to_valid_text(), F.lit(WORD_PATTERN), 0).alias("words"),
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - overlap, F.lit(1)), F.lit(stride)
    )
    word_slices = F.transform(
        starts, lambda start: F.slice("words", start, stride + overlap)
    )
    chunks = items.select("item_id", F.explode(word_slices).alias("words")).distinct()

    num_partitions = 1
    while True:
        partition_id = F.pmod(F.xxhash64("item_id", "words"), F.lit(num_partitions))
        partition_sizes = chunks.groupBy(partition_id).agg(
            F.sum(F.size("words")).alias("size")
        )
        max_size = partition_sizes.agg(F.max("size")).first()[0] or 0
        if max_size <= rule.automaton_words:
            text = F.array_join("words", " ").cast("binary").alias("text")
            return (
                chunks.select("item_id", text, partition_id.alias("part")),
                num_partitions,
            )
        num_partitions = math.ceil(
            1.1 * num_partitions * max_size / rule.automaton_words
        )


def _build_automata(
    chunks: DataFrame, num_partitions: int, window_words: int
) -> DataFrame:
    """Build one pickled ``automaton`` per ``part``, to be reused by all of its search tasks."""

    def build_automaton(group: pa.Table) -> pa.Table:
        items = zip(
            group["item_id"].to_pylist(), map(folded_words, group["text"].to_pylist())
        )
        automaton = cloudpickle.dumps(SuffixAutomaton(list(items), window_words))
        return pa.table({"part": group["part"][:1], "automaton": [automaton]})

    register_pickle_by_value()
    grouped = chunks.repartition(num_partitions, "part").groupBy("part")
    return grouped.applyInArrow(build_automaton, "part long, automaton binary")


def _search_single_automaton(chunks: DataFrame, window_words: int) -> Column:
    """Return each text's matches against a benchmark that fits in one broadcast automaton."""
    rows = _build_automata(chunks, 1, window_words).collect()
    pickled = (
        rows[0].automaton
        if rows
        else cloudpickle.dumps(SuffixAutomaton([], window_words))
    )
    broadcast = chunks.sparkSession.sparkContext.broadcast(bytes(pickled))
    return apply_to_texts(
        to_utf8_bytes(),
        _MATCH_SCHEMA,
        lambda: partial(_find_matches, cloudpickle.loads(broadcast.value)),
    )


def _search_partitioned_benchmark(
    docs: DataFrame, chunks: DataFrame, num_partitions: int, window_words: int
) -> DataFrame:
    """Return an array of per-partition match results for each row key that has a match."""
    task_keys = ["part", "share"]
    texts = docs.select(*row_key(), to_utf8_bytes().alias("text"))
    routes = stage(find_candidate_partitions(texts, chunks, window_words))
    candidates = texts.join(routes, list(ROW_KEY), "left_semi").dropDuplicates(
        list(ROW_KEY)
    )
    shard_counts = routes.groupBy("part").agg(
        F.ceil(F.sum("bytes") / _SHARE_BYTES).alias("shares")
    )
    assignments = lookup_join(routes, shard_counts, ["part"], "inner").select(
        *ROW_KEY,
        F.col("part").alias("part"),
        F.pmod(F.hash(*ROW_KEY), "shares").alias("share"),
    )
    automata = _build_automata(
        lookup_join(chunks, shard_counts, ["part"], "left_semi"),
        num_partitions,
        window_words,
    )
    replicated_automata = replicate_per_share(
        stage(automata.join(shard_counts, "part")), ["part"]
    )
    match_schema = StructType.fromDDL(_MATCH_SCHEMA)
    fields = to_arrow_schema(match_schema)

    def search_shard(shard: pa.Table, automaton_table: pa.Table) -> pa.Table:
        automaton = cloudpickle.loads(automaton_table["automaton"][0].as_py())
        results = []
        for batch in iter_batch_slices(shard.to_batches(), "text"):
            result = batch.select(list(ROW_KEY))
            for field, values in zip(fields, _find_matches(automaton, batch["text"])):
                result = result.append_column(field, pa.array(values, field.type))
            results.append(result)
        return pa.Table.from_batches(results)

    hits = (
        repartition_by_hash(candidates.join(assignments, list(ROW_KEY)), *task_keys)
        .groupBy(task_keys)
        .cogroup(
            repartition_by_hash(replicated_automata, *task_keys).groupBy(task_keys)
        )
        .applyInArrow(
            search_shard, StructType([*routes.select(*ROW_KEY).schema, *match_schema])
        )
    )
    return stage(
        hits.groupBy(*ROW_KEY).agg(
            F.collect_list(F.struct(*_MATCH_FIELDS)).alias("hits")
        )
    )


def _find_matches(
    automaton: SuffixAutomaton, text_batch: pa.Array
) -> Iterable[Sequence]:
    """Compute the ``_MATCH_SCHEMA`` fields for a non-empty batch of texts."""
    texts = text_batch.to_pylist()
    words = [folded_words(text) for text in texts]
    word_spans, item_ids = zip(*automaton.search_all(words))
    byte_spans = [
        _to_byte_spans(text, spans) if spans else []
        for text, spans in zip(texts, word_spans)
    ]
    return (
        [*map(len, words)],
        word_spans,
        byte_spans,
        [sorted(ids - {None}) for ids in item_ids],
    )


def _to_byte_spans(
    text: bytes, word_spans: list[tuple[int, int]]
) -> list[tuple[int, int]]:
    offsets = [
        *(word.start() for word in _WORD_BYTES_PATTERN.finditer(text)),
        len(text),
    ]
    return [(offsets[start], offsets[end]) for start, end in word_spans]
