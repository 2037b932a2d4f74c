"""Exact global row numbers, running totals and quantiles, without moving all data to a single partition.

Rows are range-partitioned by sort key. A window runs within each range, offset by the totals of the preceding ranges.
"""

import math
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from datetime import datetime
from fractions import Fraction
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from basketwise.functions.dates import timestamp_ntz_literal
from basketwise.limits import get_task_count
from basketwise.sources.storage import materialize

RANGES_PER_TASK = 16
MAX_RANGES = 32_768

Order = Sequence[Column | str]


def running_totals(
    df: DataFrame, order_by: Order, amounts: Mapping[str, Column]
) -> DataFrame:
    """Add each amount's inclusive running total as ``<name>`` and its grand total as ``<name>_total``.

    ``order_by`` must be unique per row so that duplicate keys cannot skew a range. Amounts must be non-null.
    """
    # Spark resamples range boundaries each time a plan runs, so materialize the rows to keep their range ids stable.
    bucketed = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    repartitioned = bucketed.repartitionById(get_task_count(df.sparkSession), "_range")
    return _add_running_totals(
        repartitioned, _compute_range_offsets(bucketed, amounts), order_by, amounts
    )


def with_position(df: DataFrame, order_by: Order) -> DataFrame:
    """Add a one-based row number ``position`` and the row count ``position_total``. See ``running_totals``."""
    return running_totals(df, order_by, {"position": F.lit(1)})


def with_group_position(
    df: DataFrame, group_col: str, order_by: Order, ranges: Column
) -> DataFrame:
    """Number rows like ``with_position``, but within each of a few large groups.

    ``ranges`` is a small integer range id that must be non-decreasing in the sort order.
    """
    bucketed = df.withColumn("_range", ranges)
    row_count = F.count("*")
    group_window = Window.partitionBy(group_col)
    offsets = bucketed.groupBy(group_col, "_range").agg(
        (F.sum(row_count).over(group_window.orderBy("_range")) - row_count).alias(
            "position_before"
        ),
        F.sum(row_count).over(group_window).alias("position_total"),
    )
    return _add_running_totals(
        bucketed, offsets, order_by, {"position": F.lit(1)}, group_col
    )


def with_tile(
    df: DataFrame, order_by: Order, num_tiles: int, ranges: Column
) -> DataFrame:
    """Add SQL's ``ntile`` to a materialized DataFrame as ``tile``. Only ranges spanning a tile boundary are sorted."""
    bucketed = df.withColumn("_range", ranges)
    with_offsets = bucketed.join(
        F.broadcast(_compute_range_offsets(bucketed, {"rows": F.lit(1)})), "_range"
    )

    def get_tile_at(local_position: str) -> Column:
        return F.expr(tile(f"rows_before + {local_position}", "rows_total", num_tiles))

    spans_tiles = get_tile_at("1") != get_tile_at("rows_inside")
    row_number = F.row_number().over(Window.partitionBy("_range").orderBy(*order_by))
    multi_tile_df = with_offsets.where(spans_tiles).withColumn("_place", row_number)
    single_tile_df = with_offsets.where(~spans_tiles).withColumn("_place", F.lit(1))
    return single_tile_df.unionByName(multi_tile_df).select(
        *df.columns, get_tile_at("_place").alias("tile")
    )


def tile(position: str, total: str, num_tiles: int) -> str:
    """Build SQL for the ``NTILE`` of a one-based position among ``total`` rows. Earlier tiles take the remainder."""
    tile_size = f"({total} div {num_tiles})"
    remainder = f"({total} % {num_tiles})"
    return f"""CAST(1 + IF({position} <= {remainder} * ({tile_size} + 1),
                           ({position} - 1) div ({tile_size} + 1),
                           ({position} - 1 - {remainder}) div {tile_size}) AS INT)"""


def get_num_ranges(spark: SparkSession) -> int:
    """Return the number of ranges to use when only a few of them will be sorted."""
    return min(RANGES_PER_TASK * get_task_count(spark), MAX_RANGES)


def _add_running_totals(
    bucketed: DataFrame,
    offsets: DataFrame,
    order_by: Order,
    amounts: Mapping[str, Column],
    *group_cols: str,
) -> DataFrame:
    range_window = Window.partitionBy(*group_cols, "_range").orderBy(*order_by)
    cumulative_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local_sums = bucketed.withColumns(
        {
            name: F.sum(amount).over(cumulative_window)
            for name, amount in amounts.items()
        }
    )
    # Safe to broadcast: the offsets have one row per range, regardless of data size.
    joined = local_sums.join(F.broadcast(offsets), [*group_cols, "_range"])
    global_sums = [
        (F.col(name) + F.col(f"{name}_before")).alias(name) for name in amounts
    ]
    return joined.select(
        *bucketed.drop("_range").columns,
        *global_sums,
        *(f"{name}_total" for name in amounts),
    )


def _compute_range_offsets(
    bucketed: DataFrame, amounts: Mapping[str, Column]
) -> DataFrame:
    """Return each amount's offset (``_before``), subtotal (``_inside``) and grand total (``_total``) per range."""
    sums = bucketed.groupBy("_range").agg(
        *(F.sum(amount).alias(f"{name}_inside") for name, amount in amounts.items())
    )
    table = sums.toArrow().sort_by("_range")
    for name in amounts:
        subtotals = table[f"{name}_inside"]
        *offsets, total = accumulate(subtotals.to_pylist(), initial=0)
        table = table.append_column(f"{name}_before", pa.array(offsets, subtotals.type))
        table = table.append_column(
            f"{name}_total", pa.array([total] * len(offsets), subtotals.type)
        )
    return bucketed.sparkSession.createDataFrame(table)


def time_quantile(df: DataFrame, column: str, quantile: float) -> datetime | None:
    """Return the earliest timestamp at or above the linearly interpolated quantile, or None if there are no timestamps.

    Successive histograms narrow the search to a day, a second and then a microsecond. Their size is bounded by the time
    span regardless of row count, and later passes read only the files that overlap the remaining interval.
    """
    timestamp = F.col(column)
    buckets = _collect_time_buckets(
        df.where(timestamp.isNotNull()), timestamp, [timestamp.cast("date")]
    )
    if not buckets:
        return None
    position = math.ceil(
        Fraction(str(quantile)) * (sum(bucket.rows for bucket in buckets) - 1)
    )
    bucket, position = _find_bucket_at_position(buckets, position)
    for grain in (
        [F.hour(timestamp), F.minute(timestamp), F.second(timestamp)],
        [timestamp],
    ):
        if bucket.first < bucket.last:
            bucket_df = df.where(
                timestamp.between(
                    timestamp_ntz_literal(bucket.first),
                    timestamp_ntz_literal(bucket.last),
                )
            )
            bucket, position = _find_bucket_at_position(
                _collect_time_buckets(bucket_df, timestamp, grain), position
            )
    return bucket.first


def _collect_time_buckets(
    df: DataFrame, timestamp: Column, grain: Sequence[Column]
) -> list[Row]:
    buckets = df.groupBy(*grain).agg(
        F.min(timestamp).alias("first"),
        F.max(timestamp).alias("last"),
        F.count("*").alias("rows"),
    )
    return sorted(buckets.select("first", "last", "rows").collect())


def _find_bucket_at_position(buckets: list[Row], position: int) -> tuple[Row, int]:
    """Return the bucket containing the zero-based ``position``, and the offset within that bucket."""
    offsets = list(accumulate((bucket.rows for bucket in buckets), initial=0))
    index = bisect_right(offsets, position) - 1
    return buckets[index], position - offsets[index]
