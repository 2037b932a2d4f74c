"""Reporting tables for the sales, segment, customer and recommendation dashboards.

``staged`` is the output of ``marts.stage_sales`` and ``segments`` is the output of ``rfm.rfm_segments``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketwise.functions.dates import format_month, month_start
from basketwise.functions.money import safe_divide, revenue
from basketwise.operators.interactions import get_purchased_pairs
from basketwise.operators.marts import repeat_purchase_rate
from basketwise.operators.ordering import running_totals
from basketwise.operators.rfm import SCORES


def order_count() -> Column:
    """Count distinct invoices. Spark shuffles by both group key and invoice, so large groups do not cause skew."""
    return F.count_distinct("invoice")


def aggregate_by_month(lines: DataFrame, key: str, *measures: Column) -> DataFrame:
    """Aggregate per ``key`` and ``year_month``."""
    totals = lines.groupBy(
        key, month_start(F.col("invoice_date")).alias("year_month")
    ).agg(*measures)
    return totals.withColumn("year_month", format_month(F.col("year_month")))


def kpi_summary(staged: DataFrame) -> DataFrame:
    """Return a single row with total revenue, order count, average order value and repeat purchase rate."""
    totals = staged.agg(
        revenue().alias("total_revenue"), order_count().alias("total_orders")
    )
    return totals.select(
        "total_revenue",
        "total_orders",
        safe_divide(F.col("total_revenue"), F.col("total_orders")).alias(
            "avg_order_value"
        ),
        repeat_purchase_rate(staged).scalar().alias("repeat_purchase_rate"),
    )


def product_volume_share(staged: DataFrame) -> DataFrame:
    """Return each product's units sold and share of total units."""
    products = staged.groupBy("stock_code").agg(F.sum("quantity").alias("quantity"))
    return products.withColumn(
        "share",
        safe_divide(F.col("quantity"), products.select(F.sum("quantity")).scalar()),
    )


def country_summary(staged: DataFrame) -> DataFrame:
    """Return order count, customer count and revenue per country, sorted by customer count descending."""
    # Two distinct counts triple the input rows, so pre-aggregate the lines to order level.
    orders = staged.groupBy("country", "customer_id", "invoice").agg(
        revenue().alias("total_price")
    )
    countries = orders.groupBy("country").agg(
        order_count().alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        revenue().alias("revenue"),
    )
    return countries.orderBy(F.desc("customers"))


def peak_month(staged: DataFrame) -> DataFrame:
    """Return the month with the highest revenue in each year, breaking ties by earliest month."""
    month = F.col("month")
    dated = staged.where(F.col("invoice_date").isNotNull())
    months = dated.groupBy(month_start(F.col("invoice_date")).alias("month")).agg(
        revenue().alias("monthly_sales")
    )
    top_month = F.max_by(month, F.struct("monthly_sales", -F.month(month)))
    return months.groupBy(F.year(month).alias("sales_year")).agg(
        format_month(top_month).alias("year_month"),
        F.max("monthly_sales").alias("monthly_sales"),
    )


def product_order_frequency(staged: DataFrame) -> DataFrame:
    """Return order count and revenue per product."""
    return staged.groupBy("stock_code").agg(
        order_count().alias("orders"), revenue().alias("total_revenue")
    )


def product_monthly_trend(staged: DataFrame) -> DataFrame:
    """Return units sold and revenue per product for each month in which it had sales."""
    return aggregate_by_month(
        staged,
        "stock_code",
        F.sum("quantity").alias("quantity"),
        revenue().alias("revenue"),
    )


def repeat_rate_by_month(staged: DataFrame) -> DataFrame:
    """Return the share of each month's buyers who have placed at least two orders by the end of that month."""
    dated = staged.where(F.col("invoice_date").isNotNull())
    orders = dated.select(
        "customer_id", month_start(F.col("invoice_date")).alias("month"), "invoice"
    ).distinct()
    bounds = orders.groupBy("customer_id", "month").agg(
        F.min("invoice").alias("low"), F.max("invoice").alias("high")
    )
    # A customer has at least two distinct invoices if and only if the running min and max differ.
    window = Window.partitionBy("customer_id").orderBy("month")
    flagged = bounds.withColumn(
        "returning", F.min("low").over(window) != F.max("high").over(window)
    )
    buyers = F.count("*")
    returning = F.count_if("returning")
    months = flagged.groupBy("month").agg(
        buyers.alias("buyers"),
        returning.alias("returning_buyers"),
        safe_divide(returning, buyers).alias("rate"),
    )
    return months.select(
        format_month(F.col("month")).alias("year_month"),
        "buyers",
        "returning_buyers",
        "rate",
    )


def order_value_vs_frequency(base: DataFrame) -> DataFrame:
    """Add each customer's ``avg_order_value`` to the output of ``rfm.rfm_base``."""
    return base.withColumn(
        "avg_order_value", safe_divide(F.col("monetary"), F.col("frequency"))
    )


def segment_summary(segments: DataFrame) -> DataFrame:
    """Return customer count and revenue per segment, largest segment first."""
    totals = segments.groupBy("segment").agg(
        F.count("*").alias("customers"), F.sum("monetary").alias("revenue")
    )
    return totals.orderBy(F.desc("customers"))


def rfm_heatmap(scored: DataFrame) -> DataFrame:
    """Count customers per observed combination of the three RFM scores."""
    return scored.groupBy(*SCORES).agg(F.count("*").alias("customers"))


def top_customers(staged: DataFrame, segments: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` customers by lifetime value, each with the country in which they spent the most."""
    top_n = segments.orderBy(F.desc("monetary"), "customer_id").limit(n)
    # The broadcast side has at most n rows.
    spending = (
        staged.join(F.broadcast(top_n), "customer_id")
        .groupBy(
            "customer_id",
            "country",
            "segment",
            "frequency",
            F.col("monetary").alias("lifetime_value"),
        )
        .agg(revenue().alias("spent"))
    )
    rank = F.row_number().over(
        Window.partitionBy("customer_id").orderBy(
            F.desc("spent"), F.asc_nulls_last("country")
        )
    )
    main_country = (
        spending.withColumn("place", rank).where("place = 1").drop("place", "spent")
    )
    return main_country.orderBy(F.desc("lifetime_value"), "customer_id").limit(n)


def revenue_concentration(staged: DataFrame) -> DataFrame:
    """Rank all customers by descending lifetime value and compute their cumulative share of revenue."""
    value = F.col("lifetime_value")
    customers = staged.groupBy("customer_id").agg(
        F.coalesce(revenue(), F.lit(0)).alias("lifetime_value")
    )
    ranked = running_totals(
        customers,
        [value.desc(), "customer_id"],
        {"position": F.lit(1), "revenue": value},
    )
    share = safe_divide(F.col("revenue"), F.col("revenue_total"))
    return ranked.select(
        "customer_id", "position", value, share.alias("cumulative_share")
    )


def recommendation_lists(recommendations: DataFrame, segments: DataFrame) -> DataFrame:
    """Collect each customer's recommendations into ``items`` in rank order, with their segment if they have one."""
    ordered = F.sort_array(F.collect_list(F.struct("rank", "stock_code")))
    lists = recommendations.groupBy("customer_id").agg(
        ordered["stock_code"].alias("items")
    )
    return lists.join(segments, "customer_id", "left").select(
        "customer_id", "segment", "items"
    )


def segment_top_products(
    staged: DataFrame, segments: DataFrame, n: int = 5
) -> DataFrame:
    """Return the top ``n`` products by buyer count in each segment."""
    pairs = get_purchased_pairs(staged).join(segments, "customer_id")
    buyer_counts = pairs.groupBy("segment", "stock_code").agg(
        F.count("*").alias("buyers")
    )
    rank = F.row_number().over(
        Window.partitionBy("segment").orderBy(F.desc("buyers"), "stock_code")
    )
    top_products = buyer_counts.withColumn("rank", rank).where(F.col("rank") <= n)
    return top_products.select(
        "segment", F.col("rank").cast("bigint"), "stock_code", "buyers"
    )
