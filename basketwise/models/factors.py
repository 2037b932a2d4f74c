"""The latent factor model used to score every recommender: a vector and a bias per customer and per product."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwise.functions.vectors import array_literal
from basketwise.sources.model_store import load_model, save_model


@dataclass(frozen=True)
class FactorModel:
    """Scores a customer-product pair as the dot product of their ``factors`` plus each side's optional ``bias``.

    ``customers`` is keyed by ``customer_id`` and ``products`` by ``stock_code``. If both have a ``model`` column they
    hold multiple models, which are scored together in a single pass.
    """

    customers: DataFrame
    products: DataFrame
    parameters: Mapping[str, Any] = field(default_factory=dict)

    @property
    def keys(self) -> list[str]:
        return ["model"] if "model" in self.products.columns else []

    def named(self, name: str) -> FactorModel:
        """Select a single model by name."""
        matches_name = F.col("model") == name
        customers, products = (
            df.where(matches_name).drop("model")
            for df in (self.customers, self.products)
        )
        return replace(self, customers=customers, products=products)

    def for_customers(
        self,
        customer_ids: DataFrame | Collection[int] | int,
        skip_unknown: bool = False,
    ) -> FactorModel:
        """Filter the model to one id, a collection of ids or a DataFrame's ``customer_id`` values.

        Unknown ids raise ``ValueError`` unless ``skip_unknown`` is set.
        """
        if not isinstance(customer_ids, DataFrame):
            id_array = array_literal(
                [customer_ids] if isinstance(customer_ids, int) else list(customer_ids),
                "bigint",
            )
            customer_ids = self.customers.sparkSession.range(1).select(
                F.explode(id_array).alias("customer_id")
            )
        customer_ids = customer_ids.select("customer_id").distinct()
        unknown = (
            []
            if skip_unknown
            else customer_ids.join(self.customers, "customer_id", "anti").take(5)
        )
        if unknown:
            raise ValueError(
                f"the model doesn't know customers such as {[row.customer_id for row in unknown]}"
            )
        return replace(
            self, customers=self.customers.join(customer_ids, "customer_id", "semi")
        )

    def customer_vectors(self) -> DataFrame:
        """Return customer factors with (bias, 1) appended as ``vector``, so one dot product gives the full score."""
        return self.customers.select(
            *self.keys,
            "customer_id",
            _augment_factors(_bias_or_zero(self.customers), _float_literal(1)),
        )

    def product_vectors(self) -> DataFrame:
        """Return product factors with (1, bias) appended as ``vector``."""
        return self.products.select(
            *self.keys,
            "stock_code",
            _augment_factors(_float_literal(1), _bias_or_zero(self.products)),
        )

    def entries(self) -> DataFrame:
        """Union customers and products into one DataFrame of ``side``, string ``id``, ``bias`` and ``factors``."""

        def to_entries(df: DataFrame, side: str, id_column: str) -> DataFrame:
            return df.select(
                F.lit(side).alias("side"),
                F.col(id_column).cast("string").alias("id"),
                _bias_or_zero(df).cast("float").alias("bias"),
                F.col("factors").cast("array<float>"),
            )

        return to_entries(self.customers, "customer", "customer_id").union(
            to_entries(self.products, "product", "stock_code")
        )

    def save(self, path: str) -> FactorModel:
        """Save the model, overwriting any existing one, and return it reloaded from ``path``."""
        spark = self.customers.sparkSession
        tables = {"customer_factors": self.customers, "product_factors": self.products}
        save_model(spark, path, tables, self.parameters)
        return FactorModel.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FactorModel:
        tables, parameters = load_model(
            spark, path, ("customer_factors", "product_factors")
        )
        return cls(tables["customer_factors"], tables["product_factors"], parameters)


def _float_literal(value: float) -> Column:
    """Return a single-precision literal, so that appending it doesn't upcast a vector to double."""
    return F.lit(value).cast("float")


def _bias_or_zero(df: DataFrame) -> Column:
    return F.col("bias") if "bias" in df.columns else _float_literal(0)


def _augment_factors(first: Column, second: Column) -> Column:
    return F.concat("factors", F.array(first, second)).alias("vector")
