"""Reporting queries for the dashboards."""

from pyspark.sql import DataFrame, SparkSession

from basketwise.functions.money import cast_amounts_to_double
from basketwise.operators import reports, rfm
from basketwise.plans.dashboards import refresh_dashboards
from basketwise.queries import inputs
from basketwise.queries.marts import REPEAT_PURCHASE_RATE_SQL, segments_sql
from basketwise.sources.storage import new_scratch_folder


def _compute_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_segments(rfm.rfm(inputs.read_staged_sales(spark, data_dir)))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top-level KPIs: revenue, order count, average order value and repeat purchase rate."""
    return cast_amounts_to_double(
        reports.kpi_summary(inputs.read_staged_sales(spark, data_dir))
    )


KPI_SUMMARY_SQL = f"""
    SELECT sum(total_price)::DOUBLE AS total_revenue, count(DISTINCT invoice) AS total_orders,
           total_revenue / nullif(total_orders, 0) AS avg_order_value,
           ({REPEAT_PURCHASE_RATE_SQL}) AS repeat_purchase_rate
    FROM invoice_lines"""


def product_volume_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's share of total units sold."""
    return reports.product_volume_share(inputs.read_staged_sales(spark, data_dir))


PRODUCT_VOLUME_SHARE_SQL = """
    SELECT stock_code, units::BIGINT AS quantity, units / nullif(sum(units) OVER (), 0) AS share
    FROM (SELECT stock_code, sum(quantity) AS units FROM invoice_lines GROUP BY ALL)"""


def country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, customers and revenue by country, sorted by customer count descending."""
    return cast_amounts_to_double(
        reports.country_summary(inputs.read_staged_sales(spark, data_dir))
    )


COUNTRY_SUMMARY_SQL = """
    SELECT country, count(DISTINCT invoice) AS orders, count(DISTINCT customer_id) AS customers,
           sum(total_price)::DOUBLE AS revenue
    FROM invoice_lines GROUP BY ALL ORDER BY customers DESC"""


def peak_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month with the highest revenue in each year."""
    return cast_amounts_to_double(
        reports.peak_month(inputs.read_staged_sales(spark, data_dir))
    )


PEAK_MONTH_SQL = """
    SELECT sales_year, year_month, amount::DOUBLE AS monthly_sales
    FROM (
        SELECT year(invoice_date)::INT AS sales_year, strftime(invoice_date, '%Y-%m') AS year_month,
               sum(total_price) AS amount
        FROM invoice_lines WHERE invoice_date IS NOT NULL GROUP BY ALL
    )
    QUALIFY row_number() OVER (PARTITION BY sales_year ORDER BY amount DESC NULLS LAST, year_month) = 1"""


def product_order_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distinct order count and revenue for each product."""
    return cast_amounts_to_double(
        reports.product_order_frequency(inputs.read_staged_sales(spark, data_dir))
    )


PRODUCT_ORDER_FREQUENCY_SQL = """
    SELECT stock_code, count(DISTINCT invoice) AS orders, sum(total_price)::DOUBLE AS total_revenue
    FROM invoice_lines GROUP BY ALL"""


def product_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units sold and revenue by product and month."""
    return cast_amounts_to_double(
        reports.product_monthly_trend(inputs.read_staged_sales(spark, data_dir))
    )


PRODUCT_MONTHLY_TREND_SQL = """
    SELECT stock_code, strftime(invoice_date, '%Y-%m') AS year_month, sum(quantity)::BIGINT AS quantity,
           sum(total_price)::DOUBLE AS revenue
    FROM invoice_lines GROUP BY ALL"""


def repeat_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of returning buyers in each month."""
    return reports.repeat_rate_by_month(inputs.read_staged_sales(spark, data_dir))


REPEAT_RATE_BY_MONTH_SQL = """
    WITH orders AS (
        SELECT DISTINCT customer_id, strftime(invoice_date, '%Y-%m') AS year_month, invoice
        FROM invoice_lines WHERE invoice_date IS NOT NULL
    ),
    visits AS (
        SELECT v.customer_id, v.year_month, count(DISTINCT o.invoice) AS orders_so_far
        FROM (SELECT DISTINCT customer_id, year_month FROM orders) v
        JOIN orders o ON o.customer_id = v.customer_id AND o.year_month <= v.year_month GROUP BY ALL
    )
    SELECT year_month, count(*) AS buyers, count(*) FILTER (orders_so_far > 1) AS returning_buyers,
           returning_buyers / buyers AS rate
    FROM visits GROUP BY year_month"""


def order_value_vs_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the order count and average order value for each customer."""
    order_values = reports.order_value_vs_frequency(
        rfm.rfm_base(inputs.read_staged_sales(spark, data_dir))
    )
    return order_values.select("customer_id", "frequency", "avg_order_value")


ORDER_VALUE_VS_FREQUENCY_SQL = """
    SELECT customer_id, count(DISTINCT invoice) AS frequency,
           sum(total_price)::DOUBLE / nullif(frequency, 0) AS avg_order_value
    FROM invoice_lines GROUP BY customer_id"""


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customers and revenue by RFM segment, sorted by customer count descending."""
    return cast_amounts_to_double(
        reports.segment_summary(_compute_segments(spark, data_dir))
    )


SEGMENT_SUMMARY_SQL = f"""
    WITH {segments_sql()}
    SELECT segment, count(*) AS customers, sum(monetary)::DOUBLE AS revenue
    FROM segments GROUP BY ALL ORDER BY customers DESC"""


def rfm_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers for each combination of recency, frequency and monetary score."""
    return reports.rfm_heatmap(_compute_segments(spark, data_dir))


RFM_HEATMAP_SQL = f"""
    WITH {segments_sql()}
    SELECT r AS recency_score, f AS frequency_score, m AS monetary_score, count(*) AS customers
    FROM segments GROUP BY ALL"""


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 customers by lifetime value, with their primary country, segment and order count."""
    return cast_amounts_to_double(
        reports.top_customers(
            inputs.read_staged_sales(spark, data_dir),
            _compute_segments(spark, data_dir),
        )
    )


TOP_CUSTOMERS_SQL = f"""
    WITH {segments_sql()},
    main_country AS (
        SELECT customer_id, country FROM invoice_lines GROUP BY customer_id, country
        QUALIFY row_number() OVER (
            PARTITION BY customer_id ORDER BY sum(total_price) DESC NULLS LAST, country NULLS LAST) = 1
    )
    SELECT customer_id, country, segment, frequency, monetary::DOUBLE AS lifetime_value
    FROM segments JOIN main_country USING (customer_id) ORDER BY monetary DESC NULLS LAST, customer_id LIMIT 10"""


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by lifetime value and compute their cumulative share of revenue."""
    return cast_amounts_to_double(
        reports.revenue_concentration(inputs.read_staged_sales(spark, data_dir))
    )


REVENUE_CONCENTRATION_SQL = """
    SELECT customer_id, row_number() OVER best AS position, amount::DOUBLE AS lifetime_value,
           (sum(amount) OVER best)::DOUBLE / nullif(sum(amount) OVER (), 0)::DOUBLE AS cumulative_share
    FROM (SELECT customer_id, coalesce(sum(total_price), 0) AS amount FROM invoice_lines GROUP BY ALL)
    WINDOW best AS (ORDER BY amount DESC, customer_id)"""


def recommendation_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's ranked hybrid recommendations and RFM segment."""
    recommendations = inputs.past_recommendations(spark, data_dir, "hybrid")
    return reports.recommendation_lists(
        recommendations, _compute_segments(spark, data_dir)
    )


RECOMMENDATION_LISTS_SQL = f"""
    WITH {segments_sql()}
    SELECT customer_id, segment, list(stock_code ORDER BY list_rank) AS items
    FROM past_recommendations LEFT JOIN segments USING (customer_id) WHERE model = 'hybrid' GROUP BY ALL"""


def segment_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 products by distinct buyer count in each RFM segment."""
    return reports.segment_top_products(
        inputs.read_staged_sales(spark, data_dir), _compute_segments(spark, data_dir)
    )


SEGMENT_TOP_PRODUCTS_SQL = f"""
    WITH {segments_sql()}, {inputs.PURCHASES_SQL}
    SELECT segment, row_number() OVER (PARTITION BY segment ORDER BY buyers DESC, stock_code) AS rank,
           stock_code, buyers
    FROM (
        SELECT segment, stock_code, count(DISTINCT customer_id) AS buyers
        FROM purchases JOIN segments USING (customer_id) GROUP BY ALL
    )
    QUALIFY rank <= 5"""


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the nine dashboard tables from one warehouse snapshot and return each table's row count and revenue."""
    table = inputs.get_warehouse_table_name(spark, data_dir)
    recommendations = inputs.past_recommendations(spark, data_dir, "hybrid")
    return cast_amounts_to_double(
        refresh_dashboards(
            spark, table, recommendations, new_scratch_folder(spark, "dashboards")
        )
    )


DASHBOARD_REFRESH_SQL = f"""
    WITH {segments_sql()},
    sizes(table_name, row_count, has_revenue) AS (
        SELECT 'kpis', 1::BIGINT, true
        UNION ALL SELECT 'months', count(*), true
                  FROM (SELECT DISTINCT strftime(invoice_date, '%Y-%m') FROM invoice_lines)
        UNION ALL SELECT 'products', count(*), true FROM (SELECT DISTINCT stock_code FROM invoice_lines)
        UNION ALL SELECT 'countries', count(*), true FROM (SELECT DISTINCT country FROM invoice_lines)
        UNION ALL SELECT 'segments', count(DISTINCT segment), true FROM segments
        UNION ALL SELECT 'order_values', count(*), true FROM segments
        UNION ALL SELECT 'heatmap', count(DISTINCT (r, f, m)), false FROM segments
        UNION ALL SELECT 'top_customers', least(count(*), 10), false FROM segments
        UNION ALL SELECT 'lists', count(DISTINCT customer_id), false FROM past_recommendations WHERE model = 'hybrid'
    )
    SELECT table_name, row_count,
           CASE WHEN has_revenue THEN (SELECT sum(total_price)::DOUBLE FROM invoice_lines) END AS revenue
    FROM sizes"""
