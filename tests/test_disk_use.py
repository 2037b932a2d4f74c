"""Tests that shuffle files and temporary copies are deleted as soon as the results that need them are persisted."""

import time
from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest
from basketwise.operators.interactions import interaction_matrix
from basketwise.schemas import INVOICE_LINES, create_small_dataframe
from basketwise.sources import storage
from tests.shops import make_themed_invoice_lines

# Global counts and sums shuffle one row per task, regardless of input size.
TOTALS_BYTES = 1_000


@pytest.fixture(scope="module")
def lines(spark):
    return create_small_dataframe(
        spark, sum(make_themed_invoice_lines(), []), INVOICE_LINES
    )


@pytest.fixture(scope="module")
def shop(lines):
    lines.createOrReplaceTempView("tidy_shop")
    return "tidy_shop"


@pytest.fixture
def shuffles_left(spark):
    """Return a function that lists the sizes of this test's remaining shuffle files larger than ``TOTALS_BYTES``.

    The function waits first to give Spark time to clean up.
    """
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    def get_remaining_sizes():
        time.sleep(1)
        return [
            size
            for path in list_shuffle_files() - existing_files
            if (size := path.stat().st_size) > TOTALS_BYTES
        ]

    existing_files = list_shuffle_files()
    return get_remaining_sizes


@pytest.mark.parametrize("choice", [None, "true", "false"])
def test_restores_shuffle_cleanup_setting_after_failure(spark, configure, choice):
    get_setting = partial(spark.conf.get, storage.SHUFFLE_CLEANUP_SETTING, None)
    configure({storage.SHUFFLE_CLEANUP_SETTING: choice} if choice else {})
    with pytest.raises(OSError), storage.releasing_shuffles(spark):
        storage.materialize(spark.range(3))
        assert get_setting() == (choice or "true")
        raise OSError
    assert get_setting() == choice
