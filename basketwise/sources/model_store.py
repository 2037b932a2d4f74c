"""Model persistence. A saved model has one Parquet table per part, plus a manifest listing them, written last."""

import uuid
from collections.abc import Collection, Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from basketwise.parallel import run_concurrently
from basketwise.sources import storage

MANIFESTS_FOLDER = "manifests"


class IncompleteModelError(RuntimeError):
    """Raised when a folder does not contain a complete model."""


def save_model(
    spark: SparkSession,
    folder: str,
    parts: Mapping[str, DataFrame],
    parameters: Mapping[str, Any],
) -> None:
    """Save a model, atomically replacing any previous version.

    Parts are written to a new version folder, so readers see the previous version until the save succeeds.
    """
    version = uuid.uuid4().hex

    def save_part(name: str) -> dict[str, Any]:
        location = f"{folder}/{version}/{name}"
        with storage.releasing_shuffles(spark):
            parts[name].write.parquet(location)
        return {
            "schema": parts[name].schema.jsonValue(),
            "files": storage.count_data_files(spark, location),
        }

    part_metadata = dict(
        zip(
            parts, run_concurrently(spark, [partial(save_part, name) for name in parts])
        )
    )
    manifest = {
        "version": version,
        "parameters": dict(parameters),
        "parts": part_metadata,
    }
    storage.commit_version(spark, f"{folder}/{MANIFESTS_FOLDER}", manifest)


def load_model(
    spark: SparkSession, folder: str, required: Collection[str] = ()
) -> tuple[dict[str, DataFrame], dict[str, Any]]:
    """Load a saved model's parts and parameters. Raise ``IncompleteModelError`` if a part or file is missing."""
    manifest = storage.read_latest_version(spark, f"{folder}/{MANIFESTS_FOLDER}")
    if manifest is None:
        raise IncompleteModelError(f"{folder} holds no finished model")
    part_metadata = manifest["parts"]
    version_folder = f"{folder}/{manifest['version']}"
    missing = [name for name in required if name not in part_metadata]
    missing += [
        name
        for name in part_metadata
        if storage.count_data_files(spark, f"{version_folder}/{name}")
        != part_metadata[name]["files"]
    ]
    if missing:
        raise IncompleteModelError(
            f"the model in {folder} lacks all or some of: {', '.join(missing)}"
        )
    parts = {
        name: spark.read.schema(StructType.fromJson(part["schema"])).parquet(
            f"{version_folder}/{name}"
        )
        for name, part in part_metadata.items()
    }
    return parts, manifest["parameters"]
