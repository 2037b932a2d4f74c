import csv
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from basketwise.schemas import INVOICE_LINES, RAW_LINES, create_small_dataframe
from basketwise.sources import storage, tables
from basketwise.sources.tables import SchemaMismatchError, Table, warehouse_table
from tests.comparing import assert_same_rows
from tests.shops import SAMPLE_INVOICE_LINES, line

INVALID_DATE_ROW = (
    "500011",
    "10001",
    "RED MUG",
    1,
    "2010-02-30 10:00:00",
    2.5,
    1.0,
    "UK",
)
MISSING_INVOICE_ROW = (None, "10001", "RED MUG", 1, None, 2.5, 1.0, "UK")
parametrize_failure_points = pytest.mark.parametrize(
    "stop",
    [(storage, "commit_version"), (Table, "_show")],
    ids=["files written", "change noted"],
)


@pytest.fixture
def raw(spark):
    return create_small_dataframe(
        spark, [*SAMPLE_INVOICE_LINES, INVALID_DATE_ROW, MISSING_INVOICE_ROW], RAW_LINES
    )


@pytest.fixture
def old_lines(spark):
    """Return two identical lines unrelated to the export, plus an exported invoice's line that is the only row in its month."""
    return create_small_dataframe(
        spark,
        [line(9, "OLD"), line(9, "OLD"), line(1, "GONE", day=100, invoice="500001")],
        INVOICE_LINES,
    )


@pytest.mark.parametrize(
    "change",
    [lambda df: df.drop("country"), lambda df: df.withColumn("price", df.quantity)],
)
def test_load_table_rejects_schema_mismatch(tmp_path, new_table, old_lines, change):
    warehouse = new_table(warehouse_table, old_lines)
    change(old_lines).write.parquet(str(tmp_path / "published"))
    for mode in ("append", "overwrite"):
        with pytest.raises(SchemaMismatchError):
            tables.load_table(str(tmp_path / "published"), warehouse, mode)
    assert_same_rows(warehouse.read(), old_lines)


def test_rejects_table_name_registered_at_another_location(spark, new_table, tmp_path):
    with pytest.raises(ValueError, match="already registered"):
        warehouse_table(
            spark, new_table(warehouse_table).name, str(tmp_path / "elsewhere")
        )


def test_failed_replace_preserves_existing_rows(new_table, old_lines):
    warehouse = new_table(warehouse_table, old_lines)
    with pytest.raises(SparkRuntimeException):
        warehouse.replace(warehouse.read().where("raise_error('stop') IS NULL"))
    assert_same_rows(warehouse.read(), old_lines)
    warehouse.replace(warehouse.read().where("stock_code = 'OLD'"))
    assert_same_rows(warehouse.read(), old_lines.where("stock_code = 'OLD'"))


def test_scan_applies_predicate_pushdown_and_column_pruning(
    spark, new_table, old_lines, capsys
):
    tables.scan_sales(
        spark,
        new_table(warehouse_table, old_lines).name,
        ["customer_id"],
        "quantity > 0",
    ).explain()
    plan = capsys.readouterr().out
    assert (
        "GreaterThan(quantity,0)" in plan
        and "ReadSchema: struct<quantity:bigint,customer_id:bigint>" in plan
    )


def test_replace_filesystem_calls_do_not_grow_with_file_count(
    spark, new_table, configure
):
    configure({"spark.sql.files.maxRecordsPerFile": 1})
    call_counts = []
    for num_files in (1, 30):
        df = create_small_dataframe(spark, [line(1, "A")] * num_files, INVOICE_LINES)
        warehouse = new_table(warehouse_table, df)
        with mock.patch.object(
            storage, "_resolve", wraps=storage._resolve
        ) as resolve_spy:
            warehouse.replace(df)
        assert (
            len(warehouse.read().selectExpr("input_file_name()").distinct().collect())
            == num_files
        )
        call_counts.append(resolve_spy.call_count)
    assert call_counts[0] == call_counts[1]
