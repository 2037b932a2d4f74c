"""Full snapshot outputs. Each write overwrites the target folder."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from basketwise.parallel import run_concurrently
from basketwise.schemas import RECOMMENDATIONS, project_schema
from basketwise.sources.csv_exports import DIALECT
from basketwise.sources.storage import releasing_shuffles

_CSV_OPTIONS = {**DIALECT, "header": "true", "lineSep": "\n"}


def write_parquet_snapshot(frame: DataFrame, folder: str) -> DataFrame:
    """Write a DataFrame to Parquet and read it back. Timestamps are stored with microsecond precision."""
    publish_dataset(frame, folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def publish_dataset(frame: DataFrame, uri: str) -> None:
    """Write a DataFrame as Parquet to any file system or object store that Spark is configured for."""
    with releasing_shuffles(frame.sparkSession):
        frame.write.mode("overwrite").parquet(uri)


def publish_datasets(frames: Mapping[str, DataFrame], parent: str) -> None:
    """Write multiple DataFrames concurrently, each to ``<parent>/<name>``."""
    spark = next(iter(frames.values())).sparkSession
    run_concurrently(
        spark,
        [
            partial(publish_dataset, frame, f"{parent}/{name}")
            for name, frame in frames.items()
        ],
    )


def export_recommendations_csv(
    recommendations: DataFrame, folder: str, with_rank: bool = True
) -> None:
    """Write CSV files, each with the header ``customer_id,stock_code,score`` and optionally ``rank``."""
    recommendations.select(*_csv_schema(with_rank).names).write.mode(
        "overwrite"
    ).options(**_CSV_OPTIONS).csv(folder)


def read_recommendations_csv(
    spark: SparkSession, folder: str, with_rank: bool = True
) -> DataFrame:
    reader = spark.read.schema(_csv_schema(with_rank)).options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    # A recommendation's stock_code is never null, so treat an empty field as an empty string.
    return reader.csv(folder).fillna({"stock_code": ""})


def _csv_schema(with_rank: bool) -> StructType:
    columns = ["customer_id", "stock_code", "score"] + (["rank"] if with_rank else [])
    return project_schema(RECOMMENDATIONS, *columns)
