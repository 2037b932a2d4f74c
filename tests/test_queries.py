"""Check that every query with reference SQL matches that SQL's results and uses a scalable physical plan."""

import importlib
import pkgutil
import re

import pytest

import basketwise.queries
from basketwise.queries import marts, reports
from tests.comparing import assert_matches_sql
from tests.conftest import LOW_LIMITS_CONF


def discover_queries_with_sql(*module_names):
    for module_info in pkgutil.iter_modules(basketwise.queries.__path__):
        module = importlib.import_module(f"basketwise.queries.{module_info.name}")
        for name, query in vars(module).items():
            sql = getattr(module, f"{name.upper()}_SQL", None)
            if (
                sql
                and callable(query)
                and (module_info.name in module_names or not module_names)
            ):
                yield pytest.param(query, sql, id=name)


def get_physical_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize(("query", "sql"), list(discover_queries_with_sql()))
def test_query_matches_sql_on_edge_cases_with_scalable_plan(
    spark, odd_dir, configure, capsys, query, sql
):
    # The dataset has timestamps that fall in this time zone's daylight saving gap.
    configure({"spark.sql.session.timeZone": "America/New_York"})
    result_df = query(spark, odd_dir)
    plan = get_physical_plan(result_df, capsys)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert not re.search(r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan)
    assert_matches_sql(result_df, sql, odd_dir)


@pytest.mark.parametrize(
    ("query", "sql"),
    list(
        discover_queries_with_sql(
            "interactions", "features", "recommending", "evaluation"
        )
    ),
)
def test_query_matches_sql_with_large_table_plan(spark, odd_dir, configure, query, sql):
    configure(LOW_LIMITS_CONF)
    assert_matches_sql(query(spark, odd_dir), sql, odd_dir)


@pytest.mark.parametrize(("query", "sql"), list(discover_queries_with_sql()))
def test_query_matches_sql_on_empty_tables(spark, empty_dir, query, sql):
    assert_matches_sql(query(spark, empty_dir), sql, empty_dir)


@pytest.mark.parametrize(
    ("query", "column", "descending"),
    [
        (marts.product_performance, "total_revenue", True),
        (marts.monthly_trend, "year_month", False),
        (reports.country_summary, "customers", True),
        (reports.segment_summary, "customers", True),
    ],
)
def test_reports_are_sorted_with_nulls_lowest(
    spark, odd_dir, query, column, descending
):
    values = [row[column] for row in query(spark, odd_dir).collect()]
    assert values == sorted(
        values, key=lambda value: (value is not None, value), reverse=descending
    )


def test_mart_prunes_unused_columns(spark, odd_dir, capsys):
    plan = get_physical_plan(marts.customer_lifetime_value(spark, odd_dir), capsys)
    assert "ReadSchema: struct<customer_id:bigint,total_price:decimal(28,4)>" in plan
    assert plan.count("Exchange") == 1
