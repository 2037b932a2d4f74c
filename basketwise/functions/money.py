"""Monetary expressions. Amounts are summed as decimals so totals are independent of row order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from basketwise.schemas import AMOUNT, PRICE


def to_decimal_price(price: Column) -> Column:
    """Cast a price to a decimal, rounding half up to four places. Return null if it is non-numeric or overflows."""
    return price.try_cast(PRICE)


def line_total(quantity: Column, price: Column) -> Column:
    return (quantity * to_decimal_price(price)).try_cast(AMOUNT)


def revenue() -> Column:
    return F.sum("total_price")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if ``denominator`` is 0. Decimal division would keep only six places."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def cast_amounts_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double after aggregation, for charts and other consumers without a decimal type."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns(
        {name: F.col(name).cast("double") for name in decimal_columns}
    )
