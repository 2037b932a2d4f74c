"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwise.operators.skew import fits_broadcast, join_salted
from basketwise.sources.storage import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Given ``(left, right)`` edges, return a materialized ``(node, root)`` table where connected nodes share a root.

    Each iteration assigns new pseudo-random ranks, maps every node to the lowest-ranked of itself and its neighbours,
    and relabels the edges. The graph shrinks by a constant fraction regardless of topology, so even a chain converges
    in O(log n) iterations. Map-side aggregation and salted joins keep high-degree nodes from causing skew.
    """
    edges_df = materialize(_normalize_edges(edges_df))
    mappings = []
    while not edges_df.isEmpty():
        mappings.append(materialize(_min_rank_neighbours(edges_df, seed=len(mappings))))
        edges_df = materialize(
            _normalize_edges(_relabel_nodes(edges_df, mappings[-1], "left", "right"))
        )
    roots_df = mappings.pop() if mappings else edges_df.toDF("node", "root")
    for mapping_df in reversed(mappings):
        roots_df = materialize(_relabel_nodes(mapping_df, roots_df, "root"))
    return roots_df


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    ordered_df = edges_df.select(
        F.least("left", "right").alias("left"),
        F.greatest("left", "right").alias("right"),
    )
    return ordered_df.where(F.col("left") != F.col("right")).distinct()


def _min_rank_neighbours(edges_df: DataFrame, seed: int) -> DataFrame:
    left_rank, right_rank = (
        F.xxhash64(F.lit(seed), endpoint) for endpoint in ("left", "right")
    )
    min_rank_node = F.when(left_rank < right_rank, F.col("left")).otherwise(
        F.col("right")
    )
    endpoints_df = edges_df.withColumn("node", F.explode(F.array("left", "right")))
    return endpoints_df.groupBy("node").agg(
        F.min_by(min_rank_node, F.least(left_rank, right_rank)).alias("root")
    )


def _relabel_nodes(
    df: DataFrame, mapping_df: DataFrame, *node_columns: str
) -> DataFrame:
    """Replace each node in ``node_columns`` with its root from ``mapping_df``, leaving unmapped nodes unchanged."""
    output_columns = df.columns
    can_broadcast = fits_broadcast(mapping_df)
    for column in node_columns:
        lookup_df = mapping_df.select(
            F.col("node").alias(column), F.col("root").alias("moved")
        )
        if can_broadcast:
            df = df.join(F.broadcast(lookup_df), column, "left")
        else:
            df = join_salted(df, lookup_df, [column], "left")
        df = df.withColumn(column, F.coalesce("moved", column)).select(output_columns)
    return df
