"""Queries that build the data marts and run their data quality tests."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwise.functions.money import cast_amounts_to_double
from basketwise.operators import marts, quality, rfm
from basketwise.plans import marts as mart_build
from basketwise.queries import inputs
from basketwise.sources.storage import new_scratch_folder

SEGMENT_NAME_SQL = """
    CASE WHEN r = 5 AND f >= 4 AND m >= 4 THEN 'Champions'
         WHEN r >= 4 AND f >= 3 THEN 'Loyal Customers'
         WHEN r >= 3 AND f >= 2 AND m >= 2 THEN 'Potential Loyalists'
         WHEN r = 5 AND f = 1 THEN 'New Customers'
         WHEN r <= 2 AND f >= 2 AND m >= 2 THEN 'At Risk'
         WHEN r <= 2 AND f <= 2 AND m <= 2 THEN 'Hibernating'
         ELSE 'Others' END"""


def segments_sql(source: str = "invoice_lines") -> str:
    """Build the ``segments`` CTE with each customer's RFM metrics, scores (r, f, m) and segment."""
    return f"""
    measures AS (
        SELECT customer_id, max(invoice_date)::DATE AS last_day, count(DISTINCT invoice) AS frequency,
               sum(total_price) AS monetary
        FROM {source} GROUP BY customer_id
    ),
    scores AS (
        SELECT *, ntile(5) OVER (ORDER BY last_day NULLS LAST, customer_id)::INT AS r,
               ntile(5) OVER (ORDER BY frequency, customer_id)::INT AS f,
               ntile(5) OVER (ORDER BY monetary NULLS FIRST, customer_id)::INT AS m
        FROM measures
    ),
    segments AS (SELECT *, {SEGMENT_NAME_SQL} AS segment FROM scores)"""


def stage_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the ``staging`` view, which has the eight typed columns that all marts read."""
    return spark.table(
        mart_build.register_staging(
            spark, inputs.get_warehouse_table_name(spark, data_dir)
        )
    )


STAGE_LINES_SQL = """
    SELECT customer_id, invoice, invoice_date, stock_code, quantity, price, country, total_price FROM invoice_lines"""


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return historical revenue per customer."""
    return cast_amounts_to_double(
        marts.customer_lifetime_value(inputs.read_staged_sales(spark, data_dir))
    )


CUSTOMER_LIFETIME_VALUE_SQL = """
    SELECT customer_id, sum(total_price)::DOUBLE AS lifetime_value FROM invoice_lines GROUP BY ALL"""


def repeat_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of customers who ordered more than once."""
    return marts.repeat_purchase_rate(inputs.read_staged_sales(spark, data_dir))


REPEAT_PURCHASE_RATE_SQL = """
    SELECT avg(repeats::INT) AS repeat_purchase_rate
    FROM (SELECT count(DISTINCT invoice) > 1 AS repeats FROM invoice_lines GROUP BY customer_id)"""


def customer_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count and total spend per customer and country."""
    return cast_amounts_to_double(
        marts.customer_country(inputs.read_staged_sales(spark, data_dir))
    )


CUSTOMER_COUNTRY_SQL = """
    SELECT customer_id, country, count(DISTINCT invoice) AS frequency, sum(total_price)::DOUBLE AS total_spent
    FROM invoice_lines GROUP BY ALL"""


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold and revenue per product, ordered by revenue descending."""
    return cast_amounts_to_double(
        marts.product_performance(inputs.read_staged_sales(spark, data_dir))
    )


PRODUCT_PERFORMANCE_SQL = """
    SELECT stock_code, sum(quantity)::BIGINT AS total_quantity_sold, sum(total_price)::DOUBLE AS total_revenue
    FROM invoice_lines GROUP BY ALL ORDER BY total_revenue DESC NULLS LAST"""


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per calendar month."""
    return cast_amounts_to_double(
        marts.monthly_trend(inputs.read_staged_sales(spark, data_dir))
    )


MONTHLY_TREND_SQL = """
    SELECT strftime(invoice_date, '%Y-%m') AS year_month, sum(total_price)::DOUBLE AS monthly_sales
    FROM invoice_lines GROUP BY ALL ORDER BY year_month NULLS FIRST"""


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's recency, frequency, monetary value, quintile scores and three-digit RFM code."""
    return cast_amounts_to_double(rfm.rfm(inputs.read_staged_sales(spark, data_dir)))


RFM_SCORES_SQL = f"""
    WITH {segments_sql()}
    SELECT customer_id, (max(last_day) OVER () - last_day)::INT AS recency, frequency, monetary::DOUBLE AS monetary,
           r AS recency_score, f AS frequency_score, m AS monetary_score, concat(r, f, m) AS rfm_segment
    FROM segments"""


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's RFM scores and map them to one of the seven named segments."""
    return rfm.rfm_segments(rfm.rfm(inputs.read_staged_sales(spark, data_dir))).select(
        "customer_id", *rfm.SCORES, "segment"
    )


RFM_SEGMENTS_SQL = f"""
    WITH {segments_sql()}
    SELECT customer_id, r AS recency_score, f AS frequency_score, m AS monetary_score, segment FROM segments"""


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per month-over-month RFM segment transition."""
    table_name = inputs.get_warehouse_table_name(spark, data_dir)
    return mart_build.track_segments(
        spark, table_name, new_scratch_folder(spark, "monthly-segments")
    )


SEGMENT_MIGRATION_SQL = f"""
    WITH dated AS (SELECT *, strftime(invoice_date, '%Y-%m') AS sold FROM invoice_lines WHERE invoice_date IS NOT NULL),
    scores AS (
        SELECT year_month, customer_id,
               ntile(5) OVER (PARTITION BY year_month ORDER BY max(invoice_date)::DATE, customer_id) AS r,
               ntile(5) OVER (PARTITION BY year_month ORDER BY count(DISTINCT invoice), customer_id) AS f,
               ntile(5) OVER (PARTITION BY year_month ORDER BY sum(total_price) NULLS FIRST, customer_id) AS m
        FROM dated JOIN (SELECT DISTINCT sold AS year_month FROM dated) ON sold <= year_month
        GROUP BY year_month, customer_id
    ),
    history AS (
        SELECT *, lag(segment) OVER (PARTITION BY customer_id ORDER BY year_month) AS previous_segment
        FROM (SELECT *, {SEGMENT_NAME_SQL} AS segment FROM scores)
    )
    SELECT year_month, previous_segment, segment, count(*) AS customers FROM history GROUP BY ALL"""


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test the staging view and the six marts; return each view's row count, revenue and test failures."""
    table_name = inputs.get_warehouse_table_name(spark, data_dir)
    build_result = mart_build.build_marts(
        spark, table_name, new_scratch_folder(spark, "data-tests")
    )
    return cast_amounts_to_double(build_result.summary())


BUILD_MARTS_SQL = """
    WITH sizes(model, row_count, test_failures) AS (
        SELECT 'staging', count(*),
               4 * count(*) - count(invoice) - count(invoice_date) - count(customer_id) - count(stock_code)
        FROM invoice_lines
        UNION ALL SELECT 'clv', count(DISTINCT customer_id), 0 FROM invoice_lines
        UNION ALL SELECT 'rfm', count(DISTINCT customer_id), 0 FROM invoice_lines
        UNION ALL SELECT 'country', count(*), 0 FROM (SELECT DISTINCT customer_id, country FROM invoice_lines)
        UNION ALL SELECT 'product_performance', count(*), count(*) - count(stock_code)
                  FROM (SELECT DISTINCT stock_code FROM invoice_lines)
        UNION ALL SELECT 'trend', count(*), 0 FROM (SELECT DISTINCT strftime(invoice_date, '%Y-%m') FROM invoice_lines)
        UNION ALL SELECT 'rpr', 1, 0
    )
    SELECT model, row_count,
           CASE WHEN model <> 'rpr' THEN (SELECT sum(total_price)::DOUBLE FROM invoice_lines) END AS revenue,
           test_failures
    FROM sizes"""


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the six not-null tests on the staging model and the marts."""
    staged_df = inputs.read_staged_sales(spark, data_dir)
    # RFM scoring only adds columns, so test the key on the base aggregate and skip the ranking.
    customers_df = rfm.rfm_base(staged_df)
    products_df = marts.product_performance(staged_df)
    models = {
        "staging": staged_df,
        "rfm": customers_df,
        "product_performance": products_df,
    }
    return mart_build.run_data_tests(models).where("test = 'not_null'").drop("test")


CHECK_NOT_NULL_SQL = """
    WITH tests(model, column_name, failures) AS (
        SELECT 'staging', 'invoice', count(*) - count(invoice) FROM invoice_lines
        UNION ALL SELECT 'staging', 'invoice_date', count(*) - count(invoice_date) FROM invoice_lines
        UNION ALL SELECT 'staging', 'customer_id', count(*) - count(customer_id) FROM invoice_lines
        UNION ALL SELECT 'staging', 'stock_code', count(*) - count(stock_code) FROM invoice_lines
        UNION ALL SELECT 'rfm', 'customer_id', count(*) - count(customer_id)
                  FROM (SELECT DISTINCT customer_id FROM invoice_lines)
        UNION ALL SELECT 'product_performance', 'stock_code', count(*) - count(stock_code)
                  FROM (SELECT DISTINCT stock_code FROM invoice_lines)
    )
    SELECT *, failures = 0 AS passed FROM tests"""


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run uniqueness tests on the product mart's key, invoice-product pairs and full sales rows."""
    sales_df = inputs.read_sales(spark, data_dir)
    checks = {
        "product_code": quality.check_unique(
            marts.product_performance(marts.stage_sales(sales_df)), ["stock_code"]
        ),
        "invoice_product": quality.check_unique(sales_df, ["invoice", "stock_code"]),
        "whole_row": quality.check_unique(sales_df, sales_df.columns, nulls_equal=True),
    }
    result_dfs = (
        result_df.select(F.lit(name).alias("check_name"), "*")
        for name, result_df in checks.items()
    )
    return reduce(DataFrame.union, result_dfs)


CHECK_UNIQUE_SQL = """
    WITH counts(check_name, n) AS (
        SELECT unnest(['product_code', 'invoice_product', 'whole_row']), 1
        UNION ALL SELECT 'invoice_product', count(*) FROM invoice_lines
                  WHERE invoice IS NOT NULL AND stock_code IS NOT NULL GROUP BY invoice, stock_code
        UNION ALL SELECT 'whole_row', n FROM (SELECT *, count(*) AS n FROM invoice_lines GROUP BY ALL)
    )
    SELECT check_name, count(*) FILTER (n > 1) AS failures, sum(n - 1)::BIGINT AS surplus_rows, max(n) = 1 AS passed
    FROM counts GROUP BY check_name"""
