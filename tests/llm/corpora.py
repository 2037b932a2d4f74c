"""Small test corpora. All texts, names, numbers and credentials in these tests are synthetic."""

import random
from collections.abc import Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.comparing import assert_same_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\f\v",
    "one",
    "One two",
    "ÉTÉ été\u00a0x\u2003y 😀 日本語",
    "a\x00b c\x1fd",
    "\n\nx\n\nx\n",
]
# Names that operators use for output or intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "key _key _found _row _leads _record _scores _salt _slices id row count place line kind value label shard "
    "fingerprint SCORE host rule n_words kept findings n_replaced part a.b"
).split()


def table(spark: SparkSession, ddl: str, rows: Sequence[Sequence]) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(arrow_table, schema)


def documents(
    spark: SparkSession, texts: Sequence, ids: Sequence | None = None, source="site"
) -> DataFrame:
    rows = [
        (id_, text, "en", source, text and len(text) or 0)
        for id_, text in zip(ids or range(len(texts)), texts)
    ]
    return table(spark, DOCUMENTS_SCHEMA, rows)


def with_clashing_columns(frame: DataFrame) -> DataFrame:
    return frame.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def prose(n_words: int, seed: int, vocab_size: int = 2000) -> str:
    """Generate deterministic sentences of lowercase pseudo-words."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"
    ]
    word_ids = [
        (
            int(vocab_size ** rng.random())
            if rng.random() < 0.5
            else rng.randrange(vocab_size)
        )
        for _ in range(n_words)
    ]
    return " ".join(
        syllables[n % 70] + syllables[n // 70 % 70] + "." * (rng.random() < 0.1)
        for n in word_ids
    )


def assert_matches_sql(frame: DataFrame, sql: str, **tables: DataFrame) -> None:
    """Assert that ``frame`` matches the DuckDB query result, ignoring any extra trailing columns."""
    with duckdb.connect() as conn:
        for name, df in tables.items():
            conn.register(name, df.toArrow())
        expected = conn.sql(sql)
        assert frame.columns[: len(expected.columns)] == expected.columns
        assert_same_rows(frame.select(expected.columns), expected.fetchall())


def assert_no_python_udfs(frame: DataFrame) -> None:
    plan = frame._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow", "UDF"))
