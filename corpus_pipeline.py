"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the folder with the ``labels`` and ``benchmark`` tables.
Every stage except the last preserves its input columns. Stages accept nulls in any column, empty and very long texts,
duplicate rows, extra columns and empty tables; see each stage's operator for how these are handled.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwise.llm.columns import named
from basketwise.llm.decontamination import drop_contaminated
from basketwise.llm.packing import pack_documents
from basketwise.llm.quality_classifier import keep_good_documents
from basketwise.llm.queries import read_corpus_table, train_quality_model
from basketwise.llm.secret_scan import fit_secret_forest, scan_secrets
from basketwise.llm.simhash import drop_near_duplicates
from basketwise.llm.starter_findings import generate_starter_findings
from basketwise.llm.tokens import Vocabulary
from basketwise.session import build_session
from basketwise.sources.storage import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on ``docs`` and drop the documents it rejects. Keep all if there are no labels."""
    return keep_good_documents(
        docs, train_quality_model(spark, docs, sf_dir), threshold=0.7
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with the benchmark or contain a shorter benchmark item in full."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars``. Documents without secrets are unchanged."""
    nested_df = docs.select(
        "text", "source", F.struct(*map(named, docs.columns)).alias("row")
    )
    scanned_df = scan_secrets(
        nested_df, fit_secret_forest(generate_starter_findings(spark))
    )
    columns = {name: F.col("row")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.col("n_secrets") > 0, F.length("text")).otherwise(
            columns["n_chars"]
        )
    return scanned_df.select(*(column.alias(name) for name, column in columns.items()))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the remaining documents and pack them into sequences that record their source document IDs."""
    return pack_documents(docs, Vocabulary.load())


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materialising each result to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the sequences")
    options = parser.parse_args()
    run(build_session(), options.tables).write.parquet(options.output)
