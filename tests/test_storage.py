from types import SimpleNamespace

import pytest

from basketwise.schemas import BIGINT, STRING, create_small_dataframe, struct
from basketwise.sources import storage
from basketwise.sources.keyed_table import KeyedTable
from tests.comparing import assert_same_rows
from tests.shops import stopping_in

SCHEMA = struct(key=STRING, value=BIGINT)


def make_mock_session(master, conf):
    spark_context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_shared_folder_uses_configured_checkpoint_dir():
    assert (
        storage.get_shared_folder(
            make_mock_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(make_mock_session("yarn", {}))


def test_materialize_writes_to_shared_folder(spark):
    files = storage.materialize(spark.range(3)).inputFiles()
    assert files and all(
        storage.get_shared_folder(spark).removeprefix("file:") in path for path in files
    )


def test_scratch_scope_removes_only_folders_created_inside_it(spark):
    before_scope_dir = storage.new_scratch_folder(spark, "earlier")
    with storage.scratch_scope(spark):
        in_scope_dir = storage.new_scratch_folder(spark, "inner")
    after_scope_dir = storage.new_scratch_folder(spark, "later")
    assert [
        storage.exists(spark, path)
        for path in (before_scope_dir, in_scope_dir, after_scope_dir)
    ] == [True, False, True]


def test_keyed_table_keeps_latest_row_per_key_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], compact_every=2)
    expected = {}
    assert table.read().isEmpty()
    for version, updates in enumerate(
        [{"a": 1, None: 2}, {"b": 3}, {None: 4}, {}, {"a": None}]
    ):
        table.upsert(create_small_dataframe(spark, updates.items(), SCHEMA), version)
        expected |= updates
        assert_same_rows(table.read(), expected.items())


def test_keyed_table_ignores_uncommitted_and_replayed_versions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert(create_small_dataframe(spark, [("a", 1)], SCHEMA), 0)
    with stopping_in(storage, "write_marker"):
        table.upsert(create_small_dataframe(spark, [("a", 2)], SCHEMA), 1)
    table.upsert(create_small_dataframe(spark, [("a", 3)], SCHEMA), 0)
    assert_same_rows(table.read(), [("a", 1)])
