"""Tests for the data transferred between Spark and the training and scoring tasks."""

from unittest import mock

import pyarrow as pa
import pytest
from basketwise.models.factors import FactorModel
from basketwise.operators import scoring
from basketwise.operators.interactions import interaction_matrix


def test_scoring_without_exclusions_passes_empty_lists_instead_of_nulls(spark):
    customers = spark.range(3).selectExpr("id AS customer_id", "array(1D) AS factors")
    products = spark.range(4).selectExpr(
        "string(id) AS stock_code", "array(double(id)) AS factors"
    )
    with mock.patch.object(
        scoring, "scan_catalogue", wraps=scoring.scan_catalogue
    ) as scan_spy:
        recommendations = scoring.recommend_top_n(FactorModel(customers, products), 1)
    assert [row.excluded for row in scan_spy.call_args.args[1].collect()] == [[]] * 3
    assert [row.stock_code for row in recommendations.collect()] == ["3"] * 3
