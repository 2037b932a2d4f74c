"""Column expressions shared by the LLM operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwise.operators.skew import join_lookup, get_unused_column_name

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def named(name: str) -> Column:
    """Reference a column by its exact name, quoting it to allow dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(named(name).cast("string"), F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark would otherwise re-evaluate it per element in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def places(count: Column) -> Column:
    """Return the indexes from 0 to ``count - 1``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def total(values: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def interleave(segments: Column, separators: Column) -> Column:
    """Rejoin split text, inserting the corresponding separator after each segment except the last."""
    return F.array_join(
        F.zip_with(
            segments, separators, lambda segment, sep: F.concat_ws("", segment, sep)
        ),
        "",
    )


def row_key(id_column: str, *content_columns: Column) -> Column:
    """Build a compact join key from the id and a content hash, which distinguishes rows with duplicate or null ids."""
    return F.struct(
        named(id_column).alias("id"), F.xxhash64(*content_columns).alias("content")
    )


def attach(
    df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join a materialized lookup table on its unique ``key`` column, and add columns derived from the match.

    ``build_columns`` receives the lookup's non-key columns as a struct, which is null for unmatched rows. The join
    handles skewed keys and preserves the row count and column order.
    """
    key_column = get_unused_column_name("_key", df)
    match_column = get_unused_column_name("_found", df)
    packed_df = lookup_df.select(
        F.col("key").alias(key_column),
        F.struct(*lookup_df.drop("key").columns).alias(match_column),
    )
    joined_df = join_lookup(
        df.withColumn(key_column, join_key), packed_df, [key_column], "left"
    )
    return joined_df.withColumns(build_columns(F.col(match_column))).drop(
        key_column, match_column
    )


def expand_struct(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, evaluating the struct only once."""
    name = get_unused_column_name("_record", df)
    struct_df = df.withColumn(name, struct_expr)
    return struct_df.withColumns(
        {field: F.col(name)[field] for field in struct_df.schema[name].dataType.names}
    ).drop(name)
