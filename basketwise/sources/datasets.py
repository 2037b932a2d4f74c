"""Dataset readers. A dataset is a folder with one ``<name>.parquet`` per table in ``schemas.DATASET_TABLES``."""

from pyspark.sql import DataFrame, SparkSession

from basketwise.schemas import DATASET_TABLES

MAX_STOP_WORDS = 100_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(DATASET_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def collect_stop_words(stop_words: DataFrame) -> frozenset[str]:
    """Collect the ``word`` column into a set. Stop words are tokenizer config, so oversized lists are rejected."""
    rows = stop_words.select("word").take(MAX_STOP_WORDS + 1)
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError(f"a stop list may hold at most {MAX_STOP_WORDS} words")
    return frozenset(row.word for row in rows if row.word is not None)
