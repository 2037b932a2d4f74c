"""Skew-resistant joins and row numbering for tables dominated by a hot key or a heavily duplicated row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from basketwise.limits import BROADCAST_BYTES, HOT_KEY_ROWS, get_task_count
from basketwise.sources.storage import materialize

WORD_BYTES = 8
# Per-row overhead of a broadcast hash table, excluding the values.
ROW_OVERHEAD_BYTES = 32
# Task limit for a stage of expensive groups, as a multiple of the usual task count.
MAX_WAVES = 16


def fits_broadcast(df: DataFrame) -> bool:
    """Scan the DataFrame and return whether its estimated size is within the broadcast threshold."""
    row_bytes = sum(
        (_estimate_bytes(F.col(field.name), field.dataType) for field in df.schema),
        F.lit(ROW_OVERHEAD_BYTES),
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES.get(
        df.sparkSession
    )


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType | BinaryType):
        content_bytes = F.octet_length(value)
    elif isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        content_bytes = _estimate_bytes(F.map_entries(value), ArrayType(entry_type))
    elif isinstance(data_type, StructType):
        content_bytes = sum(
            _estimate_bytes(value[field.name], field.dataType) for field in data_type
        )
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        content_bytes = F.array_size(value) * WORD_BYTES
    elif isinstance(data_type, ArrayType):
        content_bytes = F.aggregate(
            value,
            F.lit(0),
            lambda acc, element: acc + _estimate_bytes(element, data_type.elementType),
        )
    else:
        return F.lit(WORD_BYTES)
    return F.coalesce(content_bytes, F.lit(0)) + WORD_BYTES


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the hot keys with their salt bucket counts (``slices``), or None if there are no hot keys.

    The number of keys is capped at the task count, since any further key holds less than one task's share of rows.
    Their salt buckets total at most three per task. The result is therefore always safe to broadcast.
    """
    spark = df.sparkSession
    threshold = HOT_KEY_ROWS.get(spark)
    num_tasks = get_task_count(spark)
    hot_key_counts = df.groupBy(*keys).count().where(F.col("count") > threshold)
    top_keys = materialize(hot_key_counts.orderBy(F.desc("count")).limit(num_tasks))
    hot_row_count = sum(row["count"] for row in top_keys.select("count").collect())
    if not hot_row_count:
        return None
    rows_per_bucket = max(threshold, hot_row_count / (2 * num_tasks))
    return top_keys.select(
        *keys, F.ceil(F.col("count") / rows_per_bucket).cast("int").alias("slices")
    )


def get_unused_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in the DataFrames."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_salt_bucket_count(
    df: DataFrame, hot_keys: DataFrame, keys: Sequence[str], output_col: str = "slices"
) -> DataFrame:
    """Add each row's salt bucket count from ``find_hot_keys``, defaulting to 1. Null can be a hot key too."""
    hot_key_col = get_unused_column_name("_hot_key", df)
    hot_keys = hot_keys.select(
        F.struct(*keys).alias(hot_key_col), F.col("slices").alias(output_col)
    )
    joined = df.join(
        F.broadcast(hot_keys), F.struct(*keys) == F.col(hot_key_col), "left"
    )
    return joined.drop(hot_key_col).withColumn(
        output_col, F.coalesce(output_col, F.lit(1))
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with at most one row per key (inner, left, semi or anti).

    Uses a broadcast join if the lookup is small enough, and ``join_salted`` otherwise. The lookup is read twice, so
    materialize it first.
    """
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(keys), how)
    return join_salted(df, lookup, keys, how)


def join_salted(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join, salting each hot key across several tasks and replicating its few lookup rows."""
    hot_keys = find_hot_keys(df, keys)
    if hot_keys is None:
        return df.join(lookup, list(keys), how)
    buckets_col = get_unused_column_name("_slices", df, lookup)
    salt_col = get_unused_column_name("_salt", df, lookup)
    # Salting by input partition ID also spreads duplicate rows and, unlike a random salt, is stable across task retries.
    salted = with_salt_bucket_count(df, hot_keys, keys, buckets_col).withColumn(
        salt_col, F.spark_partition_id() % F.col(buckets_col)
    )
    salt_values = F.explode(F.sequence(F.lit(0), F.col(buckets_col) - 1))
    replicated = with_salt_bucket_count(lookup, hot_keys, keys, buckets_col).withColumn(
        salt_col, salt_values
    )
    return (
        salted.drop(buckets_col)
        .join(replicated.drop(buckets_col), [*keys, salt_col], how)
        .drop(salt_col)
    )


def prefilter_by_keys(large_df: DataFrame, small_df: DataFrame, key: str) -> DataFrame:
    """Semi-join ``large_df`` to the keys of ``small_df`` to reduce a later shuffle, if those keys can be broadcast.

    The result keeps at least every row whose key, including null, occurs in ``small_df``.
    """
    distinct_keys = small_df.select(F.col(key).alias("_wanted")).distinct()
    if not fits_broadcast(distinct_keys):
        return large_df
    return large_df.join(
        F.broadcast(distinct_keys), F.col(key).eqNullSafe(F.col("_wanted")), "semi"
    )


def group_round_robin(
    df: DataFrame, id_col: str, num_ids: int, *keys: str
) -> GroupedData:
    """Group by a column of integer IDs below ``num_ids`` and by ``keys``, assigning IDs to partitions round-robin.

    Hash partitioning a few expensive groups would give some tasks several groups and leave others idle.
    """
    num_partitions = min(num_ids, MAX_WAVES * get_task_count(df.sparkSession))
    return df.repartitionById(num_partitions, id_col).groupBy(id_col, *keys)


def with_duplicate_index(df: DataFrame) -> DataFrame:
    """Add ``copy``, a 1-based index within each group of duplicate rows that makes every row unique.

    Duplicates are counted before the shuffle and exploded after it. Very large groups are split across many tasks.
    """
    spark = df.sparkSession
    chunk_size = HOT_KEY_ROWS.get(spark)
    row_counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    num_copies = F.col("_copies")
    start_index = F.col("_first")
    chunks = row_counts.withColumn(
        "_first", F.explode(F.sequence(F.lit(1), num_copies, F.lit(chunk_size)))
    )
    hot_chunks = chunks.where(num_copies > chunk_size).repartition(
        get_task_count(spark), *df.columns, start_index
    )
    duplicate_index = F.explode(
        F.sequence(start_index, F.least(start_index + (chunk_size - 1), num_copies))
    )
    return (
        chunks.where(num_copies <= chunk_size)
        .unionByName(hot_chunks)
        .select(*df.columns, duplicate_index.alias("copy"))
    )
