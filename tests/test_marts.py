import pytest

from basketwise.operators import rfm
from basketwise.schemas import create_small_dataframe
from basketwise.sources.tables import warehouse_table
from tests.comparing import assert_same_rows


def test_rfm_segments_use_first_matching_rule(spark):
    scores = range(1, 6)
    schema = ", ".join(f"{name} int" for name in rfm.SCORES)
    scores_df = create_small_dataframe(
        spark, [(r, f, m) for r in scores for f in scores for m in scores], schema
    )
    assert dict(rfm.rfm_segments(scores_df).groupBy("segment").count().collect()) == {
        "Champions": 4,
        "Loyal Customers": 26,
        "Potential Loyalists": 24,
        "New Customers": 5,
        "At Risk": 32,
        "Hibernating": 6,
        "Others": 28,
    }


@pytest.mark.parametrize(("customers", "tiles"), [(1, 5), (3, 5), (1003, 5), (1003, 4)])
def test_rfm_scores_match_ntile(spark, customers, tiles):
    metrics_df = spark.range(customers).selectExpr(
        "id AS customer_id",
        "nullif(int(id % 7), 3) AS recency",
        "bigint(id % 50 = 0) AS frequency",
        "CAST(nullif(hash(id) % 40, 0) / 8 AS DECIMAL(38, 4)) AS monetary",
    )
    sort_orders = ("recency DESC NULLS LAST", "frequency", "monetary")
    ntile_exprs = (
        f"ntile({tiles}) OVER (ORDER BY {sort_order}, customer_id)"
        for sort_order in sort_orders
    )
    expected_df = metrics_df.selectExpr("customer_id", *ntile_exprs)
    assert_same_rows(
        rfm.rfm_scores(metrics_df, tiles).select("customer_id", *rfm.SCORES),
        expected_df,
    )
