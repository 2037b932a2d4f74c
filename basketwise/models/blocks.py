"""Data partitioning for distributed training.

The number of customers grows with the data, so they are hash-partitioned into blocks of bounded size, and a task holds
one block at a time. Product vectors are shared by all blocks: they are broadcast if they fit within the broadcast
limits, and otherwise joined to the blocks that use them. Both strategies produce the same model.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketwise.functions.hashing import bucket
from basketwise.functions.matrices import to_numpy
from basketwise.limits import BLOCK_PAIRS, BROADCAST_BYTES, BROADCAST_VECTORS
from basketwise.operators.interactions import repartition_by_customer
from basketwise.sources.storage import RollingTable, checkpoint

# A customer's vector uses about as much task memory as this many pairs.
PAIRS_PER_CUSTOMER = 8
# Small datasets are split into this many blocks, provided each has enough pairs to justify the task overhead.
SMALL_DATA_BLOCKS, MIN_BLOCK_PAIRS = 8, 2_500

BlockFunction = Callable[[pa.Table, pa.Table], pa.Table]


def build_baskets(
    pairs: DataFrame, weight: Column, repeats: Column | int = 1
) -> DataFrame:
    """Aggregate distinct pairs into one row per customer, with ``products``, ``weights`` and ``repeats`` arrays.

    Each pair adds ``repeats`` to the customer's ``examples``. Pairs are dropped unless weight and repeats are positive.
    """
    repeats = F.when(weight > 0, F.lit(repeats)).otherwise(0)
    pair = F.when(
        repeats > 0,
        F.struct("stock_code", weight.alias("weight"), repeats.alias("repeats")),
    )
    by_customer = repartition_by_customer(pairs).groupBy("customer_id")
    baskets = by_customer.agg(
        F.sum(repeats).alias("examples"),
        F.sort_array(F.collect_list(pair)).alias("bought"),
    )
    array_exprs = [
        "bought.stock_code AS products",
        "bought.weight AS weights",
        "bought.repeats AS repeats",
    ]
    return baskets.selectExpr("customer_id", "examples", *array_exprs)


def choose_block_count(spark: SparkSession, load: int) -> int:
    """Return a block count that bounds block size. It is data-driven, so every cluster trains the same model."""
    return math.ceil(
        max(
            load / BLOCK_PAIRS.get(spark),
            min(SMALL_DATA_BLOCKS, load / MIN_BLOCK_PAIRS),
        )
    )


def checkpoint_blocks(baskets: DataFrame) -> tuple[DataFrame, int, int]:
    """Partition materialized baskets by ``block``, sort and checkpoint them. Also return the block and task counts.

    There is about one task per core regardless of data size, and each task gets the same number of blocks.
    """
    spark = baskets.sparkSession
    load = baskets.agg(F.sum(F.col("examples") + PAIRS_PER_CUSTOMER)).first()[0] or 1
    min_blocks = choose_block_count(spark, load)
    num_tasks = min(
        min_blocks, max(SMALL_DATA_BLOCKS, spark.sparkContext.defaultParallelism)
    )
    num_blocks = num_tasks * math.ceil(min_blocks / num_tasks)
    blocks = baskets.select(
        bucket("customer_id", num_blocks).alias("block"),
        "customer_id",
        "products",
        "weights",
    )
    return (
        checkpoint(
            blocks.repartitionById(num_tasks, "block").sortWithinPartitions(
                "block", "customer_id"
            )
        ),
        num_blocks,
        num_tasks,
    )


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield one table for each run of consecutive rows with the same ``block``."""

    def split_by_block(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        bounds = np.flatnonzero(
            np.diff(to_numpy(batch["block"]), prepend=-1, append=-1)
        )
        return (batch[start:stop] for start, stop in pairwise(bounds))

    for _, block in groupby(
        (run for batch in batches for run in split_by_block(batch)),
        lambda run: run["block"][0].as_py(),
    ):
        yield pa.Table.from_batches(block)


class BroadcastVectors:
    """Shared vectors that are broadcast in full to every executor."""

    def __init__(self, df: DataFrame):
        self.spark = df.sparkSession
        self.schema = df.schema
        self.table = df.toArrow()
        self.broadcasts = []

    def replaced_by(self, df: DataFrame) -> BroadcastVectors:
        """Return the updated vectors. DataFrames from earlier ``map_blocks`` calls can't be recomputed afterwards."""
        updated = BroadcastVectors(df)
        # Spark would otherwise keep every iteration's shuffle files until its next full garbage collection.
        df.rdd.cleanShuffleDependencies(blocking=True)
        while self.broadcasts:
            self.broadcasts.pop().destroy()
        return updated

    def frame(self) -> DataFrame:
        return self.spark.createDataFrame(self.table, self.schema)

    def total(self, partial_agg: Callable[[pa.Table], np.ndarray]) -> np.ndarray:
        """Sum a vector-valued aggregate over the table. ``partial_agg`` must be additive across any partitioning."""
        return partial_agg(self.table)

    def map_blocks(
        self,
        blocks: DataFrame,
        block_keys: DataFrame,
        func: BlockFunction,
        schema: StructType | str,
    ) -> DataFrame:
        """Call ``func`` with each block's rows and shared vectors covering its ``key`` values in ``block_keys``."""
        broadcast_table = self.spark.sparkContext.broadcast(self.table)
        self.broadcasts.append(broadcast_table)

        def compute_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _iter_blocks(batches):
                yield from func(block, broadcast_table.value).to_batches()

        return blocks.mapInArrow(compute_blocks, schema)


class JoinedVectors:
    """Shared vectors stored in a table and joined by key, so each block receives only the rows it needs."""

    def __init__(self, df: DataFrame, num_tasks: int, versions: RollingTable):
        self.stored = versions.replace(df)
        self.tasks = num_tasks
        self.versions = versions

    def replaced_by(self, df: DataFrame) -> JoinedVectors:
        return JoinedVectors(df, self.tasks, self.versions)

    def frame(self) -> DataFrame:
        return self.stored

    def total(self, partial_agg: Callable[[pa.Table], np.ndarray]) -> np.ndarray:
        def aggregate_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for values in map(partial_agg, map(pa.table, batches)):
                yield pa.record_batch(
                    {"place": np.arange(len(values)), "value": values}
                )

        sums = (
            self.stored.mapInArrow(aggregate_batches, "place bigint, value double")
            .groupBy("place")
            .sum("value")
        )
        return sums.toArrow().sort_by("place")[1].to_numpy()

    def map_blocks(
        self,
        blocks: DataFrame,
        block_keys: DataFrame,
        func: BlockFunction,
        schema: StructType | str,
    ) -> DataFrame:
        block_vectors = (
            block_keys.distinct()
            .join(self.stored, "key")
            .withColumnRenamed("block", "recipient")
        )
        left = blocks.repartitionById(self.tasks, "block").groupBy("block")
        right = block_vectors.repartitionById(self.tasks, "recipient").groupBy(
            "recipient"
        )
        return left.cogroup(right).applyInArrow(
            lambda block, vectors: func(block, vectors), schema
        )


SharedVectors = BroadcastVectors | JoinedVectors


def distribute_vectors(
    df: DataFrame, num_vectors: int, vector_bytes: int, num_tasks: int
) -> SharedVectors:
    """Distribute vectors, one per ``key``, by broadcast or join. A version is valid until its successor is replaced."""
    spark = df.sparkSession
    if num_vectors <= BROADCAST_VECTORS.get(
        spark
    ) and num_vectors * vector_bytes <= BROADCAST_BYTES.get(spark):
        return BroadcastVectors(df)
    return JoinedVectors(df, num_tasks, RollingTable(keep=2))
