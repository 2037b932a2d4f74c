"""Schemas for the library's input and output tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
FLOAT = FloatType()
TIMESTAMP_NTZ = TimestampNTZType()
VECTOR = ArrayType(FLOAT)
PRICE = DecimalType(18, 4)
AMOUNT = DecimalType(28, 4)
AMOUNT_SUM = DecimalType(38, 4)


def struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def project_schema(schema: StructType, *names: str) -> StructType:
    return StructType([schema[name] for name in names])


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns in ``schema`` and cast them to their declared types."""
    return df.selectExpr(
        *(f"CAST({field.name} AS {field.dataType.simpleString()})" for field in schema)
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow. Unlike one built from a Python list, reading it starts no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


RAW_LINES = struct(
    invoice=STRING,
    stock_code=STRING,
    description=STRING,
    quantity=BIGINT,
    invoice_date=STRING,
    price=DOUBLE,
    customer_id=DOUBLE,
    country=STRING,
)

INVOICE_LINES = struct(
    invoice=STRING,
    stock_code=STRING,
    description=STRING,
    quantity=BIGINT,
    invoice_date=TIMESTAMP_NTZ,
    price=PRICE,
    customer_id=BIGINT,
    country=STRING,
    total_price=AMOUNT,
)

REQUESTS = struct(
    request_id=BIGINT, requested_at=TIMESTAMP_NTZ, customer_id=BIGINT, top_n=INT
)

RECOMMENDATIONS = struct(
    customer_id=BIGINT, rank=BIGINT, stock_code=STRING, score=DOUBLE
)

# Downstream consumers of the recommendation table expect this schema, with IDs as strings.
DELIVERED_RECOMMENDATIONS = struct(
    customer_id=STRING, stock_code=STRING, score=DOUBLE, rank=BIGINT
)

DATASET_TABLES = {
    "invoice_lines": INVOICE_LINES,
    "raw_invoice_lines": RAW_LINES,
    "invoice_csv_lines": struct(file_name=STRING, line_no=BIGINT, line_text=STRING),
    "customer_factors": struct(customer_id=BIGINT, model=STRING, factors=VECTOR),
    "product_factors": struct(stock_code=STRING, model=STRING, factors=VECTOR),
    "hybrid_customers": struct(customer_id=BIGINT, bias=FLOAT, embedding=VECTOR),
    "hybrid_products": struct(
        stock_code=STRING, features=ArrayType(struct(term=STRING, weight=DOUBLE))
    ),
    "hybrid_terms": struct(term=STRING, idf=DOUBLE, bias=FLOAT, embedding=VECTOR),
    "past_recommendations": struct(
        customer_id=BIGINT,
        model=STRING,
        stock_code=STRING,
        score=DOUBLE,
        list_rank=BIGINT,
    ),
    "recommendation_requests": REQUESTS,
    "stop_words": struct(word=STRING),
}
