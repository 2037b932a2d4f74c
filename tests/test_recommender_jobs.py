import csv
from dataclasses import replace

import pytest

from basketwise import cli
from basketwise.operators.splits import per_customer_split
from basketwise.plans import publishing
from basketwise.queries import inputs
from basketwise.schemas import INVOICE_LINES, create_small_dataframe
from basketwise.sources import tables
from basketwise.sources.snapshots import read_recommendations_csv
from tests.comparing import assert_same_rows, collect_rows
from tests.shops import (
    CSV_HEADER,
    SAMPLE_INVOICE_LINES,
    line,
    make_themed_invoice_lines,
)


@pytest.fixture(scope="module")
def shop(spark):
    """Register a temp view of 2,600 themed purchases and four edge-case lines, and return its name."""
    edge_case_lines = [
        line(500, "P1", day=1),
        line(501, "returned", -1),
        line(502, None),
        line(503, "P1", None),
    ]
    create_small_dataframe(
        spark, [*sum(make_themed_invoice_lines(), []), *edge_case_lines], INVOICE_LINES
    ).createOrReplaceTempView("themed_shop")
    return "themed_shop"


@pytest.fixture
def exports(tmp_path):
    (tmp_path / "exports").mkdir()
    with open(tmp_path / "exports" / "day.csv", "w", newline="") as csv_file:
        csv.writer(csv_file).writerows([CSV_HEADER.split(","), *SAMPLE_INVOICE_LINES])
    return str(tmp_path / "exports")


def test_batch_scoring_rejects_non_empty_table_without_side_effects(
    spark, odd_dir, tmp_path, new_table
):
    model = inputs.load_saved_hybrid(spark, odd_dir)
    table = new_table(tables.delivery_table)
    publishing.batch_scoring(model, str(tmp_path / "csv"), table)
    published_rows = collect_rows(table.read())
    csv_files = sorted((tmp_path / "csv").glob("*.csv"))
    assert {file.read_text().partition("\n")[0] for file in csv_files} == {
        "customer_id,stock_code,score,rank"
    }
    with pytest.raises(tables.TableNotEmptyError):
        publishing.batch_scoring(model, str(tmp_path / "csv"), table, n=1)
    assert_same_rows(table.read(), published_rows)
    assert sorted((tmp_path / "csv").glob("*.csv")) == csv_files


def test_cli_ingests_exports_and_builds_marts(spark, exports, tmp_path, capsys):
    common_args = ["--root", str(tmp_path / "shop"), "--database", "from_command_line"]
    cli.main(["ingest", *common_args, "--exports", exports])
    cli.main(["ingest", *common_args, "--exports", exports, "--mode", "append"])
    cli.main(["marts", *common_args, "--strict"])
    assert "106.4000" in capsys.readouterr().out
    assert spark.table("from_command_line.staging").count() == 18
