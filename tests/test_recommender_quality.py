"""Check that all recommender jobs beat the popularity baseline on the sample dataset with production settings."""

import pytest
from basketwise.operators import splits
from basketwise.operators.scoring import held_out_rank, recommend_unseen
from basketwise.plans.collaborative import (
    compare_models,
    scan_dated_purchases,
    build_time_holdout,
)
from basketwise.queries import inputs, training


@pytest.fixture(scope="module")
def lines(spark, data_dir):
    return scan_dated_purchases(spark, inputs.get_warehouse_table_name(spark, data_dir))


@pytest.fixture(scope="module")
def holdout(lines):
    return build_time_holdout(lines, splits.time_cutoff(lines))


@pytest.fixture(scope="module")
def precisions(spark, data_dir):
    return {
        row.model: row.precision
        for row in training.compare_collaborative_models(spark, data_dir).collect()
    }


@pytest.fixture(scope="module")
def tuned(spark, data_dir):
    return {
        (row.components, row.feature_set): row
        for row in training.tune_hybrid(spark, data_dir).collect()
    }


@pytest.mark.parametrize(
    "job", [training.hybrid_holdout, training.hybrid_cross_validation]
)
def test_hybrid_jobs_beat_popularity_baseline(spark, data_dir, job):
    rows = job(spark, data_dir).collect()
    assert rows and all(row.precision > row.baseline_precision for row in rows)


def test_all_tuning_candidates_beat_popularity_baseline(tuned):
    assert len(tuned) == 4 and all(
        row.precision > row.baseline_precision for row in tuned.values()
    )
