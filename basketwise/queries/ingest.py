"""Queries that validate and clean exports and load them into a scratch copy of the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwise.functions.dates import format_month, month_start
from basketwise.functions.money import cast_amounts_to_double, revenue
from basketwise.operators import cleaning, rfm
from basketwise.operators.marts import stage_sales
from basketwise.plans import ingest
from basketwise.plans.customer_mart import CustomerMart
from basketwise.queries import inputs
from basketwise.queries.marts import segments_sql
from basketwise.sources import csv_exports
from basketwise.sources.datasets import read_table
from basketwise.sources.snapshots import write_parquet_snapshot
from basketwise.sources.storage import new_scratch_folder
from basketwise.sources.tables import warehouse_table

# Date format used by spreadsheet exports.
SLASH_DATE_FORMAT = {"slashed": "M/d/yyyy H:mm"}

STANDARD_TIME_SQL = r"""
    CASE WHEN regexp_full_match(invoice_date, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND invoice_date >= '0001'
    THEN try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S') END"""
SLASHED_TIME_SQL = r"""
    CASE WHEN regexp_full_match(invoice_date, '\d\d?/\d\d?/\d{4} \d\d?:\d\d')
    THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M') END"""
BAD_DATE_SQL = f"(invoice_date IS NOT NULL AND {STANDARD_TIME_SQL} IS NULL)"
EXACT_PRICE_SQL = "TRY_CAST(CAST(price AS VARCHAR) AS DECIMAL(18, 4))"
LINE_TOTAL_SQL = (
    f"TRY_CAST(CAST(quantity AS DECIMAL(20, 0)) * {EXACT_PRICE_SQL} AS DECIMAL(28, 4))"
)


def clean_sql(
    source: str = "raw_invoice_lines", timestamp_sql: str = STANDARD_TIME_SQL
) -> str:
    """Build the ``clean`` CTE, which deduplicates, filters and casts raw invoice lines."""
    return f"""
    clean(invoice, stock_code, description, quantity, invoice_date, price, customer_id, country, total_price) AS (
        SELECT invoice, stock_code, description, quantity, {timestamp_sql}, {EXACT_PRICE_SQL},
               TRY_CAST(round(customer_id) AS BIGINT), country, {LINE_TOTAL_SQL}
        FROM (SELECT DISTINCT * FROM {source})
        WHERE isfinite(customer_id) AND NOT coalesce(starts_with(invoice, 'C'), false)
          AND (invoice_date IS NULL OR {timestamp_sql} IS NOT NULL)
    )"""


CSV_RECORDS_SQL = r"""
    split AS (
        SELECT *, regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){8}') AS shaped,
               [nullif(CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END, '')
                FOR f IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),', 1)] AS fields
        FROM invoice_csv_lines WHERE line_no <> 1 AND line_text <> ''
    ),
    records AS (
        SELECT file_name, line_no, line_text, fields, fields[5] AS invoice_date,
               CASE WHEN NOT shaped THEN 'shape'
                    WHEN NOT regexp_full_match(fields[4], '[+-]?\d+') THEN 'quantity'
                    WHEN fields[4] IS NOT NULL AND TRY_CAST(fields[4] AS BIGINT) IS NULL THEN 'quantity'
                    WHEN NOT regexp_full_match(fields[6], '[+-]?(\d+\.?\d*|\.\d+)') THEN 'price'
                    WHEN NOT regexp_full_match(fields[7], '[+-]?(\d+\.?\d*|\.\d+)') THEN 'customer_id' END AS malformed
        FROM split
    )"""


def csv_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid CSV records and return each with its file, line number and rejection reason."""
    validated_df = csv_exports.examine(read_table(spark, data_dir, "invoice_csv_lines"))
    return write_parquet_snapshot(
        csv_exports.reject_report(validated_df), new_scratch_folder(spark, "quarantine")
    )


CSV_REJECT_REPORT_SQL = f"""
    WITH {CSV_RECORDS_SQL}
    SELECT file_name, line_no, coalesce(malformed, 'invoice_date') AS reason, line_text
    FROM records WHERE malformed IS NOT NULL OR {BAD_DATE_SQL}"""


def clean_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw snapshot, drop cancellations and rows without a customer, parse dates and add line totals."""
    return ingest.clean_export(
        inputs.create_scratch_run(spark), inputs.read_raw_invoice_lines(spark, data_dir)
    )


CLEAN_INVOICE_LINES_SQL = f"WITH {clean_sql()} SELECT * FROM clean"


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count and total amount removed by each cleaning rule."""
    return cast_amounts_to_double(
        cleaning.cleaning_audit(inputs.read_raw_invoice_lines(spark, data_dir))
    )


CLEANING_AUDIT_SQL = f"""
    WITH assessed AS (
        SELECT CASE WHEN NOT coalesce(isfinite(customer_id), false) THEN 'missing_customer'
                    WHEN row_number() OVER (PARTITION BY invoice, stock_code, description, quantity, invoice_date,
                                                         price, customer_id, country) > 1 THEN 'duplicate'
                    WHEN {BAD_DATE_SQL} THEN 'bad_date'
                    WHEN starts_with(invoice, 'C') THEN 'cancelled'
                    ELSE 'kept' END AS outcome,
               {LINE_TOTAL_SQL} AS amount
        FROM raw_invoice_lines
    )
    SELECT o.outcome, count(j.outcome) AS lines, coalesce(sum(amount), 0)::DOUBLE AS amount
    FROM (VALUES ('missing_customer'), ('duplicate'), ('bad_date'), ('cancelled'), ('kept')) o(outcome)
    LEFT JOIN assessed j ON j.outcome = o.outcome GROUP BY ALL"""


def parse_invoice_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw line's date string, detected format and parsed timestamp."""
    parsed_df = cleaning.parse_invoice_date(
        inputs.read_raw_invoice_lines(spark, data_dir), SLASH_DATE_FORMAT
    )
    return parsed_df.select(
        "invoice", "stock_code", "date_text", "form", "invoice_date"
    )


PARSE_INVOICE_DATES_SQL = f"""
    WITH parsed AS (
        SELECT invoice, stock_code, invoice_date AS date_text, {STANDARD_TIME_SQL} AS standard,
               {SLASHED_TIME_SQL} AS slashed
        FROM raw_invoice_lines
    )
    SELECT invoice, stock_code, date_text,
           CASE WHEN date_text IS NULL THEN 'missing' WHEN standard IS NOT NULL THEN 'standard'
                WHEN slashed IS NOT NULL THEN 'slashed' ELSE 'unreadable' END AS form,
           coalesce(standard, slashed) AS invoice_date
    FROM parsed"""


def append_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the cleaned export to the warehouse and return the resulting monthly line counts and revenue."""
    warehouse = inputs.create_scratch_table(
        spark, warehouse_table, inputs.read_sales(spark, data_dir)
    )
    run = inputs.create_scratch_run(spark)
    ingest.append_load(
        run,
        inputs.read_raw_invoice_lines(spark, data_dir),
        run.path("published"),
        warehouse,
    )
    by_month = warehouse.read().groupBy(
        month_start(F.col("invoice_date")).alias("year_month")
    )
    totals_df = by_month.agg(F.count("*").alias("lines"), revenue().alias("revenue"))
    return cast_amounts_to_double(
        totals_df.withColumn("year_month", format_month(F.col("year_month")))
    )


APPEND_LOAD_SQL = f"""
    WITH {clean_sql()}
    SELECT strftime(invoice_date, '%Y-%m') AS year_month, count(*) AS lines, sum(total_price)::DOUBLE AS revenue
    FROM (SELECT * FROM invoice_lines UNION ALL BY NAME SELECT * FROM clean) GROUP BY ALL"""


def merge_new_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the cleaned export into the warehouse and return the inserted lines."""
    warehouse = inputs.create_scratch_table(
        spark, warehouse_table, inputs.read_sales(spark, data_dir)
    )
    return ingest.merge_new_lines(
        inputs.create_scratch_run(spark),
        inputs.read_raw_invoice_lines(spark, data_dir),
        warehouse,
    )


MERGE_NEW_LINES_SQL = f"""
    WITH {clean_sql()}
    SELECT c.* FROM clean c ANTI JOIN invoice_lines w
      ON c.invoice IS NOT DISTINCT FROM w.invoice AND c.stock_code IS NOT DISTINCT FROM w.stock_code
     AND c.description IS NOT DISTINCT FROM w.description AND c.quantity IS NOT DISTINCT FROM w.quantity
     AND c.invoice_date IS NOT DISTINCT FROM w.invoice_date AND c.price IS NOT DISTINCT FROM w.price
     AND c.customer_id IS NOT DISTINCT FROM w.customer_id AND c.country IS NOT DISTINCT FROM w.country"""


def upsert_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the export by invoice and return each warehouse invoice's action, line count and revenue."""
    warehouse = inputs.create_scratch_table(
        spark, warehouse_table, inputs.read_sales(spark, data_dir)
    )
    actions_df = ingest.upsert_invoices(
        inputs.create_scratch_run(spark),
        inputs.read_raw_invoice_lines(spark, data_dir),
        warehouse,
    )
    invoices_df = (
        warehouse.read()
        .groupBy("invoice")
        .agg(F.count("*").alias("lines"), revenue().alias("revenue"))
    )
    with_action_df = invoices_df.join(actions_df, "invoice", "left").fillna(
        {"action": "kept"}
    )
    return cast_amounts_to_double(
        with_action_df.select("invoice", "action", "lines", "revenue")
    )


UPSERT_INVOICES_SQL = f"""
    WITH {clean_sql()}
    SELECT invoice, action, count(*) AS lines, sum(total_price)::DOUBLE AS revenue
    FROM (
        SELECT invoice, total_price, 'kept' AS action FROM invoice_lines ANTI JOIN clean USING (invoice)
        UNION ALL
        SELECT invoice, total_price,
               CASE WHEN invoice IN (SELECT invoice FROM invoice_lines) THEN 'replaced' ELSE 'inserted' END
        FROM clean WHERE invoice IS NOT NULL
    ) GROUP BY ALL"""


def incremental_customer_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer-country mart, merge in the export's new invoices and return each row with its action."""
    mart = CustomerMart(spark, new_scratch_folder(spark, "customer-mart"))
    mart.create(inputs.read_sales(spark, data_dir))
    changes_df = mart.apply(
        cleaning.clean_sales(inputs.read_raw_invoice_lines(spark, data_dir))
    )
    join_key = F.struct("customer_id", "country")
    with_action_df = mart.read().join(
        changes_df.select(join_key.alias("group"), "action"),
        join_key == F.col("group"),
        "left",
    )
    return cast_amounts_to_double(
        with_action_df.drop("group").fillna({"action": "unchanged"})
    )


INCREMENTAL_CUSTOMER_MART_SQL = f"""
    WITH {clean_sql()}
    SELECT customer_id, country, count(DISTINCT invoice) AS frequency, sum(total_price)::DOUBLE AS total_spent,
           CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'unchanged' END AS action
    FROM (
        SELECT *, false AS is_new FROM invoice_lines
        UNION ALL BY NAME
        SELECT *, true AS is_new FROM clean ANTI JOIN invoice_lines USING (invoice) WHERE invoice IS NOT NULL
    ) GROUP BY customer_id, country"""


def raw_to_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw export and compute each customer's RFM code and segment."""
    staged_df = stage_sales(
        cleaning.clean_sales(inputs.read_raw_invoice_lines(spark, data_dir))
    )
    return rfm.rfm_segments(rfm.rfm(staged_df)).select(
        "customer_id", "rfm_segment", "segment"
    )


RAW_TO_RFM_SQL = f"""
    WITH {clean_sql()}, {segments_sql("clean")}
    SELECT customer_id, concat(r, f, m) AS rfm_segment, segment FROM segments"""
