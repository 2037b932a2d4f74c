import pandas as pd
import pytest

from basketwise.queries import estimates


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def lines(folder):
    return pd.read_parquet(f"{folder}/invoice_lines.parquet")


def is_close(estimate, exact, rel_tol=0.05, abs_tol=2):
    return abs(estimate - exact) <= max(rel_tol * exact, abs_tol)


def test_approx_country_reach_is_within_tolerance_at_every_level(spark, folder, lines):
    lines = lines.dropna(subset=["country", "invoice_date"])
    lines = lines.assign(year_month=lines.invoice_date.dt.strftime("%Y-%m"), none="")
    grouping_sets = {
        "country_month": ["country", "year_month"],
        "country": ["country", "none"],
        "month": ["none", "year_month"],
        "total": ["none", "none"],
    }
    groups = {
        (level, *key): group
        for level, keys in grouping_sets.items()
        for key, group in lines.groupby(keys)
    }
    reach = estimates.approx_country_reach(spark, folder).collect()
    assert len(reach) == len(groups)
    for row in reach:
        group = groups[row.level, row.country or "", row.year_month or ""]
        assert row.lines == len(group)
        assert is_close(row.customers, group.customer_id.nunique()) and is_close(
            row.orders, group.invoice.nunique()
        )


def test_approx_product_reach_is_within_tolerance(spark, folder, lines):
    groups = {
        None if pd.isna(code) else code: group
        for code, group in lines.groupby("stock_code", dropna=False)
    }
    reach = estimates.approx_product_reach(spark, folder).collect()
    assert len(reach) == len(groups)
    for row in reach:
        group = groups[row.stock_code]
        assert row.lines == len(group)
        assert is_close(row.buyers, group.customer_id.nunique()) and is_close(
            row.orders, group.invoice.nunique()
        )


def test_approx_time_cutoff_is_near_80th_percentile(spark, folder, lines):
    timestamps = lines[
        lines.stock_code.notna() & (lines.quantity > 0)
    ].invoice_date.dropna()
    row = estimates.approx_time_cutoff(spark, folder).first()
    assert (timestamps < row.cutoff).mean() <= 0.801 and (
        timestamps <= row.cutoff
    ).mean() >= 0.799
    train_count = sum(timestamps < row.cutoff)
    assert (row.lines, row.train_lines, row.test_lines) == (
        len(timestamps),
        train_count,
        len(timestamps) - train_count,
    )


def test_approx_rfm_scores_respect_ties_and_quintiles(spark, folder):
    scores_pdf = estimates.approx_rfm_scores(spark, folder).toPandas()
    for metric, sign in (("recency", -1), ("frequency", 1), ("monetary", 1)):
        signed_values = (scores_pdf[metric] * sign).dropna()
        scores = scores_pdf[f"{metric}_score"].dropna()
        assert signed_values.index.equals(scores.index)
        assert (
            scores.groupby(signed_values).nunique().max() == 1
            and scores.groupby(signed_values).max().is_monotonic_increasing
        )
        assert (
            (signed_values.rank(method="min") - 1) / len(signed_values)
            <= scores / 5 + 0.01
        ).all()
        assert (
            signed_values.rank(method="max") / len(signed_values)
            >= (scores - 1) / 5 - 0.01
        ).all()


def test_estimates_handle_empty_tables(spark, empty_dir):
    assert tuple(estimates.approx_time_cutoff(spark, empty_dir).first()) == (
        0,
        None,
        0,
        0,
    )
    for query in (
        estimates.approx_country_reach,
        estimates.approx_product_reach,
        estimates.approx_rfm_scores,
    ):
        assert query(spark, empty_dir).isEmpty()
