"""Check that each streaming job matches its batch equivalent after a restart that replays a micro-batch."""

import random
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from basketwise.operators import marts
from basketwise.operators.interactions import get_purchased_pairs
from basketwise.operators.scoring import answer_requests
from basketwise.queries import inputs
from basketwise.schemas import DATASET_TABLES
from basketwise.sources.datasets import read_table
from basketwise.sources.storage import materialize
from basketwise.streaming import aggregates, requests
from basketwise.streaming.batches import TriggerConfig
from tests.comparing import assert_same_rows
from tests.shops import make_arrow_table, make_edge_case_tables


@pytest.fixture
def play(tmp_path):
    """Return a runner that streams one file, deletes the checkpoint commits to force a replay, then restarts with a second."""
    source_dir = tmp_path / "source"
    job_dir = tmp_path / "job"
    source_dir.mkdir()

    def run_with_replay(job, write_file):
        for part in range(2):
            for commit_file in (job_dir / "checkpoint" / "commits").glob("*"):
                commit_file.unlink()
            write_file(source_dir, part)
            job(
                str(source_dir), str(job_dir), TriggerConfig(files_per_batch=1)
            ).awaitTermination()
        return str(job_dir)

    return run_with_replay


def make_two_part_writer(table_name):
    rows = make_edge_case_tables()[table_name]
    random.Random(4).shuffle(rows)
    halves = [
        make_arrow_table(rows[part::2], DATASET_TABLES[table_name]) for part in range(2)
    ]
    return lambda source_dir, part: pq.write_table(
        halves[part], source_dir / f"{part}.parquet"
    )


def test_late_arriving_lines_update_monthly_aggregates(spark, play, odd_dir):
    job_dir = play(
        partial(aggregates.track_months, spark), make_two_part_writer("invoice_lines")
    )
    monthly_df = aggregates.month_table(spark, job_dir).read()
    sales_df = inputs.read_sales(spark, odd_dir)
    assert_same_rows(monthly_df.drop("lines"), marts.monthly_trend(sales_df))
    assert monthly_df.agg(F.sum("lines")).first()[0] == sales_df.count()


def test_invoice_spanning_batches_counts_as_one_order(spark, play, odd_dir):
    job_dir = play(
        partial(aggregates.track_customers, spark),
        make_two_part_writer("invoice_lines"),
    )
    order_count = F.count_distinct("invoice")
    sales_by_customer = inputs.read_sales(spark, odd_dir).groupBy("customer_id")
    expected_df = sales_by_customer.agg(
        F.max("invoice_date"), order_count, F.sum("total_price"), order_count > 1
    )
    assert_same_rows(aggregates.customer_table(spark, job_dir).read(), expected_df)


def test_each_request_is_served_exactly_once(spark, play, odd_dir):
    model = inputs.load_saved_als(spark, odd_dir)
    sales_df = inputs.read_sales(spark, odd_dir)
    job_dir = play(
        partial(requests.serve_requests, model, sales_df),
        make_two_part_writer("recommendation_requests"),
    )
    expected_df = answer_requests(
        model,
        read_table(spark, odd_dir, "recommendation_requests"),
        get_purchased_pairs(sales_df),
    )
    assert_same_rows(
        requests.read_responses(spark, job_dir),
        expected_df.withColumn("items", F.col("items.stock_code")),
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


@pytest.mark.parametrize("callers", [[], [None], [-3, 7, 7, None, *range(500, 540)]])
def test_filters_to_requested_customers_with_in_predicate_or_join(
    spark, monkeypatch, callers
):
    stored_df = materialize(spark.range(-10, 1000).toDF("customer_id"))
    requests_df = spark.range(1).select(
        F.explode(F.lit(callers).cast("array<bigint>")).alias("customer_id")
    )
    expected = [(customer_id,) for customer_id in set(callers) - {None}]
    [filtered_df] = requests.filter_to_requested_customers(requests_df, stored_df)
    assert_same_rows(filtered_df, expected)
    assert (
        not expected
        or "PushedFilters: [In(customer_id"
        in filtered_df._jdf.queryExecution().executedPlan().toString()
    )
    monkeypatch.setattr(requests, "MAX_LISTED_CUSTOMERS", 1)
    assert_same_rows(
        *requests.filter_to_requested_customers(requests_df, stored_df), expected
    )
