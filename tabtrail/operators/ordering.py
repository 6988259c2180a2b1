"""Skew-resistant ordered windows that can distribute a single key across the cluster.

A regular window sends all rows of a key to one task, or the whole table if it has no partition
keys. This module uses a sample to detect hot keys, which hold more than one task's share of the
rows, and range-partitions them into slices. Windows run per slice, and a summary table with one row
per slice propagates totals and neighbouring rows across slice boundaries. Other keys incur no
extra cost.

Boundaries use the full sort key, so tied or null timestamps are split like any other value. The
sample only affects load balancing: results are exact for any boundaries.
"""

import json
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from tabtrail.operators.layout import (
    repartition_round_robin,
    get_shuffle_partitions,
    round_robin_index,
)
from tabtrail.sources.scratch import stage

# Session config for the minimum number of rows at which a key is worth splitting.
MIN_ROWS_SETTING = "spark.tabtrail.leastRowsToCut"
_DEFAULT_MIN_ROWS = 25_000

_SLICES_PER_PARTITION = 4

# Limits the sample size, the number of boundaries and the size of the broadcast slice summary.
MAX_SLICES = 65_536
_SAMPLES_PER_SLICE = 16
_MIN_SAMPLES = 2_048

# The maximum length of the serialized boundaries inlined in a query plan.
_MAX_PLAN_CHARS = 100_000

# The length of the string prefix used to range-partition rows in a global sort.
_RANGE_CHARS = 200

_SLICE_COLUMN = "_slice"
_POSITION_COLUMN = "_position"


@dataclass(frozen=True)
class Ordering:
    """A window partitioned by ``keys`` and sorted by ``order``, ascending with nulls last.

    ``order`` must uniquely identify each row within a key. ``cuts`` holds the slice boundaries.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: Sequence[dict] = ()

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> "Ordering":
        """Choose slice boundaries from a sample of ``df``, which should be a stored or staged table.

        The boundaries can be reused for any subset of ``df``.
        """
        num_rows = df.count()
        min_rows_setting = df.sparkSession.conf.get(
            MIN_ROWS_SETTING, str(_DEFAULT_MIN_ROWS)
        )
        # Without keys, slices are the only source of parallelism, so split regardless of size.
        min_rows = int(min_rows_setting) if keys else 1
        if num_rows <= min_rows:
            return cls(keys, order)
        num_slices = min(MAX_SLICES, _SLICES_PER_PARTITION * get_shuffle_partitions(df))
        boundaries = _compute_slice_boundaries(
            df.select(_position_fields(keys, order)), num_rows, num_slices
        )
        min_boundaries = max(
            _SLICES_PER_PARTITION + 1, min_rows * (num_slices - 1) / num_rows
        )
        key_counts = Counter(boundary["key"] for boundary in boundaries)
        return cls(
            keys,
            order,
            [
                boundary
                for boundary in boundaries
                if key_counts[boundary["key"]] >= min_boundaries
            ],
        )

    def numbered(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a 1-based row number within each key."""
        row_number = F.row_number().over(self._within_slice()).cast("bigint")
        if not self.cuts:
            return df.withColumn(output_col, row_number)
        return self._accumulated(
            df,
            output_col,
            row_number,
            F.sum,
            F.lit(1),
            lambda local, offset: local + F.zeroifnull(offset),
        )

    def with_running_max(
        self, df: DataFrame, output_col: str, value: Column
    ) -> DataFrame:
        """Add the running maximum of ``value`` within each key, including the current row."""
        running_max = F.max(value).over(_cumulative_window(self._within_slice(), 0))
        if not self.cuts:
            return df.withColumn(output_col, running_max)
        return self._accumulated(df, output_col, running_max, F.max, value, F.greatest)

    def with_neighbours(
        self,
        df: DataFrame,
        columns: Sequence[str],
        running_sums: Mapping[str, Column],
        outline: Callable[[DataFrame, list[str]], DataFrame] | None = None,
    ) -> DataFrame:
        """Add ``previous`` and ``next`` structs, and running sums of per-row increments.

        The structs hold ``columns`` from the adjacent rows and are null at the start and end of a
        key, respectively. Each increment in ``running_sums`` is a non-null integer computed from
        ``columns`` and ``previous``.

        Summarizing the slices requires a second shuffle of a few columns of the hot keys. To reduce
        it, ``outline`` receives those rows and the columns that identify a slice, and may drop any
        rows that affect neither a slice's first and last rows nor its sums.
        """
        sliced_df = self._sliced(df)
        neighbours_df = self._linked(
            repartition_round_robin(sliced_df, _SLICE_COLUMN) if self.cuts else df,
            columns,
        )
        running_window = _cumulative_window(self._within_slice(), 0)
        sums = {
            name: F.sum(increment).over(running_window)
            for name, increment in running_sums.items()
        }
        if self.cuts:
            hot_keys_df = sliced_df.filter(self._is_cut())
            hot_keys_df = (
                outline(hot_keys_df, [*self.keys, _SLICE_COLUMN])
                if outline
                else hot_keys_df
            )
            summary_df = self._slice_edges(hot_keys_df, columns, running_sums)
            neighbours_df = self._join_per_slice(neighbours_df, summary_df).withColumns(
                {side: F.coalesce(side, f"_{side}") for side in ("previous", "next")}
            )
            sums = {
                name: total + F.zeroifnull(f"_{name}") for name, total in sums.items()
            }
        sum_cols = [total.alias(name) for name, total in sums.items()]
        return neighbours_df.select(*df.columns, "previous", "next", *sum_cols)

    def _linked(self, sliced_df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add the previous and next rows within the same slice."""
        row_struct = F.struct(*columns)
        window = self._within_slice()
        return sliced_df.withColumns(
            {
                "previous": F.lag(row_struct).over(window),
                "next": F.lead(row_struct).over(window),
            }
        )

    def _accumulated(
        self,
        df: DataFrame,
        output_col: str,
        running_value: Column,
        aggregate: Callable[[Column | str], Column],
        value: Column,
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        """Combine a running value within each slice with the aggregate of the preceding slices."""
        sliced_df = self._sliced(df)
        preceding_agg = aggregate("_total").over(
            _cumulative_window(self._across_slices(), -1)
        )
        summary_df = (
            sliced_df.filter(self._is_cut())
            .groupBy(*self.keys, _SLICE_COLUMN)
            .agg(aggregate(value).alias("_total"))
            .select(*self.keys, _SLICE_COLUMN, preceding_agg.alias("_earlier"))
        )
        running_df = repartition_round_robin(sliced_df, _SLICE_COLUMN).withColumn(
            output_col, running_value
        )
        joined_df = self._join_per_slice(running_df, summary_df)
        return joined_df.select(
            *df.columns, combine(F.col(output_col), F.col("_earlier")).alias(output_col)
        )

    def _slice_edges(
        self,
        hot_keys_df: DataFrame,
        columns: Sequence[str],
        running_sums: Mapping[str, Column],
    ) -> DataFrame:
        """Return the rows just before and after each slice, and the sums of all preceding slices."""
        row_struct = F.struct(*columns)
        is_first = F.isnull("previous")
        summary_df = (
            self._linked(hot_keys_df, columns)
            .groupBy(*self.keys, _SLICE_COLUMN)
            .agg(
                F.first(F.when(is_first, row_struct), ignorenulls=True).alias("_first"),
                F.first(F.when(F.isnull("next"), row_struct), ignorenulls=True).alias(
                    "_last"
                ),
                *[
                    F.sum(F.when(is_first, 0).otherwise(increment)).alias(f"_{name}")
                    for name, increment in running_sums.items()
                ],
            )
        )
        window = self._across_slices()
        # The increment for a slice's first row depends on the last row of the previous slice.
        first_rows_df = summary_df.select(
            "*", "_first.*", F.lag("_last").over(window).alias("previous")
        )
        return first_rows_df.select(
            *self.keys,
            _SLICE_COLUMN,
            F.col("previous").alias("_previous"),
            F.lead("_first").over(window).alias("_next"),
            *[
                F.sum(increment + F.col(f"_{name}"))
                .over(_cumulative_window(window, -1))
                .alias(f"_{name}")
                for name, increment in running_sums.items()
            ],
        )

    def _sliced(self, df: DataFrame) -> DataFrame:
        """Add each row's slice ID by binary search over the boundaries, one projection per step."""
        if not self.cuts:
            return df
        fields = _position_fields(self.keys, self.order)
        position_type = df.select(fields).schema.toNullable()
        df = df.withColumns(
            {
                _POSITION_COLUMN: F.struct(fields).cast(position_type),
                _SLICE_COLUMN: F.lit(0),
            }
        )
        slice_index = F.col(_SLICE_COLUMN)
        for pivots in self._cuts_per_step(df.sparkSession, ArrayType(position_type)):
            is_above_pivot = F.col(_POSITION_COLUMN) > F.get(pivots, slice_index)
            df = df.withColumn(
                _SLICE_COLUMN, slice_index * 2 + F.when(is_above_pivot, 1).otherwise(0)
            )
        return df.withColumn(
            _SLICE_COLUMN, round_robin_index(self.keys, slice_index)
        ).drop(_POSITION_COLUMN)

    def _cuts_per_step(
        self, spark: SparkSession, array_type: ArrayType
    ) -> list[Column]:
        """Return the pivots for each binary search step, staged in a table if too large to inline."""
        strides = [2**level for level in reversed(range(len(self.cuts).bit_length()))]
        json_arrays = [
            json.dumps(self.cuts[n - 1 :: 2 * n], default=_to_iso_string)
            for n in strides
        ]
        if sum(map(len, json_arrays)) <= _MAX_PLAN_CHARS:
            return [
                F.from_json(F.lit(json_array), array_type) for json_array in json_arrays
            ]
        staged_df = stage(spark.createDataFrame([json_arrays]))
        return [
            staged_df.select(F.from_json(name, array_type)).scalar()
            for name in staged_df.columns
        ]

    def _is_cut(self) -> Column:
        return _key_hash(self.keys).isin({boundary["key"] for boundary in self.cuts})

    def _within_slice(self) -> WindowSpec:
        partition_cols = [*self.keys, _SLICE_COLUMN] if self.cuts else self.keys
        return Window.partitionBy(*partition_cols).orderBy(
            *map(F.asc_nulls_last, self.order)
        )

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)

    def _join_per_slice(self, df: DataFrame, summary_df: DataFrame) -> DataFrame:
        """Broadcast-join a summary of at most ``2 * MAX_SLICES`` rows on a null-safe struct key."""
        join_key = F.struct(*self.keys, _SLICE_COLUMN)
        summary_df = summary_df.withColumn("_group", join_key).drop(
            *self.keys, _SLICE_COLUMN
        )
        return df.withColumn("_group", join_key).join(
            F.broadcast(summary_df), "_group", "left"
        )


def numbered(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each key. ``df`` is read several times, so stage it first."""
    return Ordering.of(df, keys, order).numbered(df, output_col)


def with_global_row_number(
    df: DataFrame, order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based global row number without inlining long sort key strings in the query plan.

    Rows are range-partitioned, sorted and staged once with their position in the partition. A table
    with one row per partition then offsets the positions by the sizes of the preceding partitions.
    """
    partitioned_df = df.repartitionByRange(
        *map(F.asc_nulls_last, _sort_key_prefix(df, order))
    )
    sorted_df = partitioned_df.sortWithinPartitions(*map(F.asc_nulls_last, order))
    position_cols = {
        _SLICE_COLUMN: F.spark_partition_id(),
        _POSITION_COLUMN: F.monotonically_increasing_id(),
    }
    staged_df = stage(sorted_df.withColumns(position_cols))
    last_row_number = F.sum("size").over(
        _cumulative_window(Window.orderBy(_SLICE_COLUMN), 0)
    )
    offsets_df = (
        staged_df.groupBy(_SLICE_COLUMN)
        .agg(F.count("*").alias("size"), F.max(_POSITION_COLUMN).alias("last"))
        .select(_SLICE_COLUMN, (last_row_number - F.col("last")).alias("_shift"))
    )
    row_number = (F.col(_POSITION_COLUMN) + F.col("_shift")).alias(output_col)
    return staged_df.join(F.broadcast(offsets_df), _SLICE_COLUMN).select(
        *df.columns, row_number
    )


def _sort_key_prefix(df: DataFrame, order: Sequence[str]) -> list[Column]:
    """Return an order-preserving prefix of the sort key, truncated within the first long string."""
    prefix_cols, is_untruncated = [], F.lit(True)
    for name in order:
        is_string = isinstance(df.schema[name].dataType, StringType)
        prefix = F.substring(name, 1, _RANGE_CHARS) if is_string else F.col(name)
        prefix_cols.append(F.when(is_untruncated, prefix))
        if is_string:
            is_untruncated &= ~F.length(prefix).eqNullSafe(_RANGE_CHARS)
    return prefix_cols


def _compute_slice_boundaries(
    positions_df: DataFrame, num_rows: int, num_slices: int
) -> list[dict]:
    """Return sampled positions that split the rows into slices of roughly equal size."""
    sample_size = max(_MIN_SAMPLES, _SAMPLES_PER_SLICE * num_slices)
    sample = positions_df.sample(min(1.0, sample_size / num_rows), seed=0).toArrow()
    sample = sample.sort_by([(name, "ascending") for name in sample.column_names])
    boundary_indices = sorted(
        {i * sample.num_rows // num_slices for i in range(1, num_slices)}
    )
    return sample.take(boundary_indices).to_pylist()


def _key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(*keys) if keys else F.lit(0)


def _position_fields(keys: Sequence[str], order: Sequence[str]) -> list[Column]:
    fields = [_key_hash(keys).alias("key")]
    for index, name in enumerate(order):
        fields += [
            F.isnull(name).alias(f"missing_{index}"),
            F.col(name).alias(f"value_{index}"),
        ]
    return fields


def _cumulative_window(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)


def _to_iso_string(time) -> str:
    return time.isoformat()
