from collections import Counter

import pytest
from pyspark.sql import functions as F

from basketwise.operators import interactions, splits
from basketwise.queries import inputs
from tests.comparing import assert_same_rows, collect_rows
from tests.conftest import LOW_LIMITS_CONF


@pytest.fixture
def lines(spark, odd_dir):
    return inputs.interactions(spark, odd_dir)


def test_per_customer_split_assigns_90_percent_to_train(lines, either_plan):
    split_rows = splits.per_customer_split(lines).collect()
    assert_same_rows([row[:4] for row in split_rows], lines)
    line_counts = Counter(row.customer_id for row in split_rows)
    assert all(row.customer_lines == line_counts[row.customer_id] for row in split_rows)
    train_counts = Counter(
        row.customer_id for row in split_rows if row.split == "train"
    )
    assert train_counts == {
        customer_id: max(1, count * 9 // 10)
        for customer_id, count in line_counts.items()
    }


@pytest.mark.parametrize("folds", [3, 7])
def test_kfold_split_is_balanced_with_remainder_in_first_folds(lines, folds):
    split_rows = splits.kfold_split(lines, folds).collect()
    assert_same_rows([row[:4] for row in split_rows], lines)
    fold_size, remainder = divmod(len(split_rows), folds)
    assert Counter(row.fold for row in split_rows) == {
        fold: fold_size + (fold <= remainder) for fold in range(1, folds + 1)
    }


@pytest.mark.parametrize("split", [splits.per_customer_split, splits.kfold_split])
def test_random_split_depends_only_on_seed(lines, configure, split):
    baseline_rows = collect_rows(split(lines))
    assert Counter(baseline_rows) != Counter(collect_rows(split(lines, seed=43)))
    configure({**LOW_LIMITS_CONF, "spark.sql.shuffle.partitions": 5})
    assert_same_rows(
        split(lines.repartition(7).sortWithinPartitions(F.desc("stock_code"))),
        baseline_rows,
    )


def test_random_splits_are_not_biased_by_row_values(spark):
    # Half of the rows are duplicates of a single row.
    lines_df = spark.range(20_000).selectExpr(
        "1 AS customer_id", "greatest(id, 10000) AS quantity"
    )
    quantity_bucket = F.expr("quantity div 2500")
    test_fraction_df = (
        splits.per_customer_split(lines_df)
        .groupBy(quantity_bucket)
        .agg(F.avg(F.expr("int(split = 'test')")))
    )
    assert [fraction for _, fraction in test_fraction_df.collect()] == pytest.approx(
        [0.1] * 4, abs=0.025
    )
    mean_fold_df = (
        splits.kfold_split(lines_df).groupBy(quantity_bucket).agg(F.avg("fold"))
    )
    assert [mean for _, mean in mean_fold_df.collect()] == pytest.approx(
        [2] * 4, abs=0.07
    )


def test_leave_last_out_pairs_matches_line_level_split(lines, either_plan):
    active_lines_df = interactions.filter_active_customers(lines.dropna(), 2)
    line_split_df = splits.leave_last_out_split(active_lines_df)
    pair_split_df = splits.leave_last_out_pairs(active_lines_df)
    train_df = interactions.interaction_matrix(line_split_df.where("split = 'train'"))
    assert_same_rows(pair_split_df.where("lines > 0").drop("held_out"), train_df)


def test_customer_sample_has_expected_size_and_is_deterministic(spark):
    def get_sampled_ids(customers_df, **options):
        return {
            row.customer_id
            for row in splits.sample_customers(customers_df, **options)
            .where("sampled")
            .collect()
        }

    customers_df = spark.range(1000).toDF("customer_id")
    sampled_ids = get_sampled_ids(customers_df)
    assert (
        len(sampled_ids) == 100
        and 30 < sum(customer_id < 500 for customer_id in sampled_ids) < 70
    )
    assert (
        get_sampled_ids(customers_df.repartition(7))
        == sampled_ids
        != get_sampled_ids(customers_df, seed=1)
    )
    assert len(get_sampled_ids(customers_df, n=5000)) == 1000
