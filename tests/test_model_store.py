import pytest
from pyspark.errors import SparkRuntimeException

from basketwise.sources.model_store import IncompleteModelError, load_model, save_model
from tests.comparing import assert_same_rows


def test_save_overwrites_model_even_when_reading_from_same_path(spark, tmp_path):
    save_model(
        spark,
        str(tmp_path),
        {"ids": spark.range(3), "extra": spark.range(1)},
        {"size": 3},
    )
    parts, _ = load_model(spark, str(tmp_path))
    save_model(spark, str(tmp_path), {"ids": parts["ids"].where("id > 0")}, {"size": 2})
    parts, parameters = load_model(spark, str(tmp_path))
    assert list(parts) == ["ids"] and parameters == {"size": 2}
    assert_same_rows(parts["ids"], [(1,), (2,)])


@pytest.mark.parametrize("lost", ["manifests/0*", "*/ids/part-00000*"])
def test_load_rejects_model_with_missing_file(spark, tmp_path, lost):
    save_model(spark, str(tmp_path), {"ids": spark.range(10)}, {})
    next(tmp_path.glob(lost)).unlink()
    with pytest.raises(IncompleteModelError):
        load_model(spark, str(tmp_path))


def test_load_rejects_model_without_required_parts(spark, tmp_path):
    save_model(spark, str(tmp_path), {"ids": spark.range(1)}, {})
    with pytest.raises(IncompleteModelError, match="terms"):
        load_model(spark, str(tmp_path), required=["ids", "terms"])


def test_failed_save_preserves_previous_model(spark, tmp_path):
    save_model(spark, str(tmp_path), {"ids": spark.range(1)}, {})
    with pytest.raises(SparkRuntimeException):
        failing_df = spark.range(1).selectExpr("int(raise_error('stop')) AS id")
        save_model(
            spark,
            str(tmp_path),
            {"ids": spark.range(5), "more": failing_df},
            {"new": True},
        )
    parts, parameters = load_model(spark, str(tmp_path))
    assert list(parts) == ["ids"] and parameters == {}
    assert_same_rows(parts["ids"], [(0,)])
