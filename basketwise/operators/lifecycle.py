"""Month-end snapshots of each customer's RFM segment, and transitions between segments."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketwise.functions.dates import format_month, month_start
from basketwise.functions.vectors import array_literal
from basketwise.operators.ordering import with_position
from basketwise.operators.rfm import SCORES, TILES, rfm_segments
from basketwise.operators.skew import join_lookup
from basketwise.schemas import create_small_dataframe
from basketwise.sources.storage import materialize

MEASURES = ("last_day", "frequency", "monetary")


def monthly_segments(staged: DataFrame) -> DataFrame:
    """Return RFM scores, segment and ``previous_segment`` per customer and ``year_month``.

    A customer appears in every month with any sales, starting from their first. Each snapshot uses only lines dated
    up to that month's end, so later months never change it.
    """
    snapshots = _compute_month_end_measures(staged)

    def compute_score(measure: int) -> Column:
        crossed_boundaries = F.filter(
            "starts",
            lambda start: (start["measure"] == measure) & (start <= _key(measure)),
        )
        return (1 + F.size(F.coalesce(crossed_boundaries, F.array()))).alias(
            SCORES[measure]
        )

    with_boundaries = join_lookup(
        snapshots, materialize(_compute_tile_boundaries(snapshots)), ["month"], "left"
    )
    month = format_month(F.date_from_unix_date("month")).alias("year_month")
    segments = rfm_segments(
        with_boundaries.select(
            "customer_id", month, *map(compute_score, range(len(MEASURES)))
        )
    )
    customer_window = Window.partitionBy("customer_id").orderBy("year_month")
    return segments.withColumn(
        "previous_segment", F.lag("segment").over(customer_window)
    )


def segment_migration(segments: DataFrame) -> DataFrame:
    """Count ``customers`` in ``monthly_segments`` by month and segment transition, including unchanged segments."""
    return segments.groupBy("year_month", "previous_segment", "segment").agg(
        F.count("*").alias("customers")
    )


def _compute_month_end_measures(staged: DataFrame) -> DataFrame:
    """Compute each customer's measures as of each month end. ``month`` is the month's first day, in epoch days."""
    invoice_date = F.col("invoice_date")
    month = F.col("month")
    dated = staged.where(invoice_date.isNotNull()).withColumn(
        "month", F.unix_date(month_start(invoice_date))
    )
    by_order = dated.groupBy("customer_id", "invoice", month)
    orders = by_order.agg(
        F.unix_date(F.max(invoice_date).cast("date")).alias("day"),
        F.sum("total_price").alias("spent"),
    )
    # An invoice that spans multiple months is counted once, in its earliest month.
    is_new = F.col("invoice").isNotNull() & (
        month == F.min(month).over(Window.partitionBy("customer_id", "invoice"))
    )
    cumulative_window = Window.partitionBy("customer_id").orderBy(month)
    customer_months = orders.withColumn("is_new", is_new).groupBy("customer_id", month)
    customer_months = customer_months.agg(
        F.max("day").alias("last_day"),
        F.sum(F.count_if("is_new")).over(cumulative_window).alias("frequency"),
        F.sum(F.sum("spent")).over(cumulative_window).alias("monetary"),
        F.lead(month).over(cumulative_window).alias("next_visit"),
    )
    customer_months = materialize(customer_months)
    months = array_literal(
        [m for (m,) in customer_months.select(month).distinct().collect()], "int"
    )
    snapshot_months = F.filter(
        months,
        lambda m: (m >= month) & F.coalesce(m < F.col("next_visit"), F.lit(True)),
    )
    return customer_months.select(
        "customer_id", F.explode(snapshot_months).alias("month"), *MEASURES
    )


def _key(measure: int) -> Column:
    """Build the sort key that orders customers from worst to best on one measure. Null values sort first."""
    value = F.col(MEASURES[measure]).cast("decimal(38, 4)")
    return F.struct(
        F.lit(measure).alias("measure"), value.alias("value"), "customer_id"
    )


def _compute_tile_boundaries(snapshots: DataFrame) -> DataFrame:
    """Return each month's tile boundary keys as ``starts``, using one range-partitioned sort across all months."""
    positions, offset = [], 0
    for _, num_customers in sorted(snapshots.groupBy("month").count().collect()):
        tile_size, remainder = divmod(num_customers, TILES)
        for _ in MEASURES:
            tile_indices = range(1, min(TILES, num_customers))
            positions += [
                (offset + 1 + tile * tile_size + min(tile, remainder),)
                for tile in tile_indices
            ]
            offset += num_customers
    keys = snapshots.select(
        "month", F.explode(F.array(*map(_key, range(len(MEASURES))))).alias("key")
    )
    # Safe to broadcast: there are at most twelve positions per month.
    boundary_positions = F.broadcast(
        create_small_dataframe(snapshots.sparkSession, positions, "position bigint")
    )
    boundaries = with_position(keys, ["month", "key"]).join(
        boundary_positions, "position", "semi"
    )
    return boundaries.groupBy("month").agg(F.collect_list("key").alias("starts"))
