"""Distributed scoring of customers against product vectors, without materializing their cross join.

A catalogue within the broadcast limits is broadcast, and customers are scored against it in batches. A larger one is
sharded, each customer block is cogrouped with each shard, and Spark merges the partial results.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from basketwise.functions.hashing import bucket
from basketwise.limits import BROADCAST_BYTES, BROADCAST_VECTORS, get_task_count
from basketwise.models.factors import FactorModel
from basketwise.operators.catalogue import Catalogue
from basketwise.operators.clustered_catalogue import (
    ClusteredCatalogue,
    cluster_products,
)
from basketwise.operators.skew import group_round_robin
from basketwise.sources.storage import materialize

CUSTOMERS_PER_BLOCK = 50_000


@dataclass(frozen=True)
class CatalogueQuery:
    """A catalogue query to run for each batch of customers, and the customer key columns to keep in the result.

    Passing calibration customers as ``trial`` enables approximate search. Each shard is then clustered and tuned once.
    """

    ask: Callable[[Catalogue, pa.Table], pa.Array]
    answer_type: DataType
    keys: Sequence[str]
    trial: pa.Table | None = None

    def search(self, products: pa.Table) -> Catalogue:
        return (
            Catalogue(products) if self.trial is None else ClusteredCatalogue(products)
        )

    def prepare(self, products: pa.Table) -> pa.Table:
        if self.trial is None:
            return products
        names = _get_model_names(products) or [None]
        return pa.concat_tables(
            cluster_products(
                _filter_by_model(products, name), _filter_by_model(self.trial, name)
            )
            for name in names
        )

    def answer(self, catalogue: Catalogue, customers: pa.Table) -> pa.Table:
        return customers.select(self.keys).append_column(
            "answer", self.ask(catalogue, customers)
        )

    def schema(self, customers: DataFrame) -> StructType:
        return StructType(
            [
                *(customers.schema[key] for key in self.keys),
                StructField("answer", self.answer_type),
            ]
        )


def scan_catalogue(
    model: FactorModel, customers: DataFrame, question: CatalogueQuery, merge: Column
) -> DataFrame:
    """Query the model's products, returning each customer's keys and ``answer``. ``merge`` aggregates shard results."""
    limit = BROADCAST_VECTORS.get(customers.sparkSession)
    products = model.product_vectors().limit(limit + 1).toArrow()
    can_broadcast = (
        products.num_rows <= limit
        and products.nbytes <= BROADCAST_BYTES.get(customers.sparkSession)
    )
    if can_broadcast or not products.num_rows:
        return _query_broadcast(products, customers, question)
    return (
        _query_shards(model, customers, question, limit)
        .groupBy(*question.keys)
        .agg(merge.alias("answer"))
    )


def _query_broadcast(
    products: pa.Table, customers: DataFrame, question: CatalogueQuery
) -> DataFrame:
    broadcast_products = customers.sparkSession.sparkContext.broadcast(
        question.prepare(products)
    )

    def query_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_catalogue = cache(
            lambda name: question.search(
                _filter_by_model(broadcast_products.value, name)
            )
        )
        for batch in map(pa.table, batches):
            for name in _get_model_names(batch):
                yield from question.answer(
                    get_catalogue(name), _filter_by_model(batch, name)
                ).to_batches()

    return customers.mapInArrow(query_batches, question.schema(customers))


def _query_shards(
    model: FactorModel, customers: DataFrame, question: CatalogueQuery, shard_size: int
) -> DataFrame:
    num_tasks = get_task_count(customers.sparkSession)
    num_shards = math.ceil(model.products.count() / shard_size)
    num_blocks = max(
        math.ceil(model.customers.count() / CUSTOMERS_PER_BLOCK),
        num_tasks // num_shards,
        1,
    )
    num_cells = num_blocks * num_shards
    # Block b and shard s are cogrouped in cell b * num_shards + s.
    first_cell = bucket("customer_id", num_blocks) * num_shards
    replicated_customers = customers.withColumn(
        "cell", F.explode(F.sequence(first_cell, first_cell + (num_shards - 1)))
    )
    shard_cells = F.sequence(
        bucket("stock_code", num_shards), F.lit(num_cells - 1), F.lit(num_shards)
    )
    products = model.product_vectors()
    if question.trial is not None:
        sharded = products.withColumn("shard", bucket("stock_code", num_shards))
        clustered_schema = f"{sharded.schema.toDDL()}, cluster bigint, probes bigint"
        products = group_round_robin(sharded, "shard", num_shards).applyInArrow(
            lambda shard: question.prepare(shard), clustered_schema
        )
        products = materialize(products)
    replicated_products = products.repartition(num_tasks, "stock_code").withColumn(
        "shard_cell", F.explode(shard_cells)
    )
    customer_groups = group_round_robin(
        replicated_customers, "cell", num_cells, *model.keys
    )
    product_groups = group_round_robin(
        replicated_products, "shard_cell", num_cells, *model.keys
    )

    def query_cell(batch: pa.Table, shard: pa.Table) -> pa.Table:
        return question.answer(question.search(shard), batch)

    return customer_groups.cogroup(product_groups).applyInArrow(
        query_cell, question.schema(customers)
    )


def _get_model_names(table: pa.Table) -> list[str | None]:
    return (
        table["model"].unique().to_pylist() if "model" in table.column_names else [None]
    )


def _filter_by_model(table: pa.Table, name: str | None) -> pa.Table:
    return table if name is None else table.filter(pc.equal(table["model"], name))
