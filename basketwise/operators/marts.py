"""The staging model and the customer, product and monthly marts.

They are written in SQL so that one definition serves as both a DataFrame transformation and a catalog view. Null keys
form their own group, lines are not deduplicated, and an order is a distinct non-null invoice.
"""

from pyspark.sql import DataFrame

STAGING = """
    SELECT CAST(customer_id AS BIGINT) AS customer_id, invoice, invoice_date, stock_code, quantity, price, country,
           total_price
    FROM {sales}"""

CUSTOMER_LIFETIME_VALUE = """
    SELECT customer_id, SUM(total_price) AS lifetime_value FROM {staged} GROUP BY customer_id"""

REPEAT_PURCHASE_RATE = """
    SELECT try_divide(count_if(orders > 1), COUNT(*)) AS repeat_purchase_rate
    FROM (SELECT COUNT(DISTINCT invoice) AS orders FROM {staged} GROUP BY customer_id)"""

CUSTOMER_COUNTRY = """
    SELECT customer_id, country, COUNT(DISTINCT invoice) AS frequency, SUM(total_price) AS total_spent
    FROM {staged} GROUP BY customer_id, country"""

PRODUCT_PERFORMANCE = """
    SELECT stock_code, SUM(quantity) AS total_quantity_sold, SUM(total_price) AS total_revenue
    FROM {staged} GROUP BY stock_code ORDER BY total_revenue DESC"""

MONTHLY_TREND = """
    SELECT date_format(month, 'yyyy-MM') AS year_month, SUM(total_price) AS monthly_sales
    FROM (SELECT trunc(CAST(invoice_date AS DATE), 'month') AS month, total_price FROM {staged})
    GROUP BY month ORDER BY month"""


def stage_sales(sales: DataFrame) -> DataFrame:
    """Select the eight warehouse columns used by the marts."""
    return sales.sparkSession.sql(STAGING, sales=sales)


def customer_lifetime_value(staged: DataFrame) -> DataFrame:
    """Return historical revenue per customer, with no forecasting or discounting."""
    return staged.sparkSession.sql(CUSTOMER_LIFETIME_VALUE, staged=staged)


def repeat_purchase_rate(staged: DataFrame) -> DataFrame:
    """Return a single row with the share of customers who placed more than one order."""
    return staged.sparkSession.sql(REPEAT_PURCHASE_RATE, staged=staged)


def customer_country(staged: DataFrame) -> DataFrame:
    """Return order count and spend per customer and country. A customer who changed country has multiple rows."""
    return staged.sparkSession.sql(CUSTOMER_COUNTRY, staged=staged)


def product_performance(staged: DataFrame) -> DataFrame:
    """Return units sold and revenue per product, highest revenue first."""
    return staged.sparkSession.sql(PRODUCT_PERFORMANCE, staged=staged)


def monthly_trend(staged: DataFrame) -> DataFrame:
    """Return revenue for each month with sales, in chronological order."""
    return staged.sparkSession.sql(MONTHLY_TREND, staged=staged)
