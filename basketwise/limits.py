"""Size thresholds for choosing an execution strategy. Each can be overridden in the Spark configuration."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class Limit:
    setting: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum size of a broadcast lookup table. Larger tables use a salted shuffle join.
BROADCAST_BYTES = Limit("spark.basketwise.broadcastBytes", 64 * 1024 * 1024)

# Maximum number of product or feature vectors to broadcast. Larger sets are sharded and joined.
BROADCAST_VECTORS = Limit("spark.basketwise.broadcastVectors", 100_000)

# Keys with more rows than this are treated as hot keys and spread across multiple tasks.
HOT_KEY_ROWS = Limit("spark.basketwise.hotKeyRows", 100_000)

# Number of customer-product pairs that one training task holds in memory.
BLOCK_PAIRS = Limit("spark.basketwise.blockPairs", 500_000)


def get_task_count(spark: SparkSession) -> int:
    """Return the target tasks per stage: one per core, or the configured number of shuffle partitions if larger."""
    sc = spark.sparkContext
    configured_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    configured_partitions = configured_partitions or spark.conf.get(
        SHUFFLE_PARTITIONS, None
    )
    # On a cluster, some executors may not have registered yet, so also consider Spark's default partition count.
    default_partitions = 1 if is_local(spark) else spark.conf.get(SHUFFLE_PARTITIONS)
    return max(sc.defaultParallelism, int(configured_partitions or default_partitions))


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
