import pytest
from pyspark.sql import functions as F

from basketwise import limits
from basketwise.operators import skew
from basketwise.schemas import create_small_dataframe
from tests.comparing import assert_same_rows, collect_rows
from tests.conftest import LOW_LIMITS_CONF


def largest_task_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def many_tasks(configure):
    configure(
        {
            **LOW_LIMITS_CONF,
            "spark.sql.shuffle.partitions": 16,
            "spark.sql.adaptive.enabled": False,
        }
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_join_lookup_matches_standard_join(spark, either_plan, how):
    key_expr = "CASE WHEN id < 100 THEN 1 WHEN id < 150 THEN 2 WHEN id > 200 THEN id END AS key"
    skewed_df = spark.range(0, 300, 1, 6).selectExpr("id", key_expr)
    lookup_df = spark.range(1, 300, 2).selectExpr("id AS key", "-id AS value")
    assert_same_rows(
        skew.join_lookup(skewed_df, lookup_df, ["key"], how),
        skewed_df.join(lookup_df, "key", how),
    )


def test_join_lookup_spreads_hot_key_across_partitions(spark, many_tasks):
    skewed_df = spark.range(0, 3000, 1, 24).selectExpr("IF(id % 10 = 0, id, 1) AS key")
    assert (
        largest_task_share(
            skew.join_lookup(skewed_df, spark.range(3000).toDF("key"), ["key"])
        )
        < 0.3
    )


def test_large_duplicate_group_is_indexed_across_partitions(spark, many_tasks):
    indexed_df = skew.with_duplicate_index(
        create_small_dataframe(
            spark, [(None,)] * 1005 + [("a",)] * 10 + [("b",)], "value string"
        )
    )
    expected = [
        (value, i + 1)
        for value, count in ((None, 1005), ("a", 10), ("b", 1))
        for i in range(count)
    ]
    assert_same_rows(indexed_df, expected)
    assert largest_task_share(indexed_df) < 0.3


def test_fits_broadcast_uses_size_in_bytes(spark, configure):
    configure({limits.BROADCAST_BYTES.setting: 10_000})
    assert skew.fits_broadcast(spark.range(100))
    assert not skew.fits_broadcast(spark.range(1000))
    nested_df = spark.range(2).selectExpr(
        "array(named_struct('text', repeat('x', 6000))) AS nested"
    )
    assert not skew.fits_broadcast(nested_df)


@pytest.mark.parametrize(
    "shape", ["binary({})", "array(binary({}))", "map(1, {})", "map({}, 1)"]
)
def test_fits_broadcast_counts_full_size_of_binary_and_map_columns(
    spark, configure, shape
):
    configure({limits.BROADCAST_BYTES.setting: 10_000})
    small_df, large_df = (
        spark.range(2).selectExpr(shape.format(f"repeat('x', {n})") + " AS value")
        for n in (4000, 6000)
    )
    assert skew.fits_broadcast(small_df) and not skew.fits_broadcast(large_df)


def test_prefilter_by_keys_keeps_all_potential_matches(spark, either_plan):
    large_df = create_small_dataframe(spark, [(1,), (1,), (2,), (None,)], "key int")
    small_df = create_small_dataframe(spark, [(1,), (None,)], "key int")
    assert [
        row
        for row in collect_rows(skew.prefilter_by_keys(large_df, small_df, "key"))
        if row != (2,)
    ] == [(1,), (1,), (None,)]
