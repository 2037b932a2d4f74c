"""Run a job from the command line. All job outputs are stored under one root directory."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from basketwise.functions.dates import DEFAULT_TIMESTAMP_FORMATS
from basketwise.models.hybrid import HybridModel
from basketwise.plans import (
    collaborative,
    dashboards,
    hybrid,
    ingest,
    marts,
    nightly,
    publishing,
    selection,
)
from basketwise.plans.run import Run
from basketwise.plans.serving import LIST_LENGTH, Recommender
from basketwise.schemas import RECOMMENDATIONS, conform_to_schema
from basketwise.session import build_session
from basketwise.sources import tables
from basketwise.sources.datasets import collect_stop_words

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Workspace:
    """Resolves the tables and paths under the root directory."""

    spark: SparkSession
    options: argparse.Namespace

    def path(self, name: str) -> str:
        return f"{self.options.root.rstrip('/')}/{name}"

    def run(self) -> Run:
        log.info("to resume this run, pass --run-id %s", self.options.run_id)
        return Run(
            self.spark, self.path(f"runs/{self.options.job}/{self.options.run_id}")
        )

    def warehouse(self) -> tables.Table:
        return tables.warehouse_table(
            self.spark,
            f"{self.options.database}.invoice_lines",
            self.path("invoice_lines"),
        )

    def recommendations(self) -> tables.Table:
        table_name = f"{self.options.database}.recommendations"
        return tables.delivery_table(
            self.spark, table_name, self.path("recommendations")
        )

    def stop_words(self) -> frozenset[str]:
        if self.options.stop_words is None:
            return frozenset(StopWordsRemover.loadDefaultStopWords("english"))
        return collect_stop_words(self.spark.read.parquet(self.options.stop_words))


def _run_ingest(shop: Workspace) -> None:
    """clean a folder of CSV exports and load it into the warehouse"""
    run = shop.run()
    exports_path = shop.options.exports
    published_path = shop.path("published")
    formats = shop.options.date_forms
    match shop.options.mode:
        case "replace":
            ingest.daily_ingest(
                run, exports_path, published_path, shop.warehouse(), formats
            )
        case "append":
            ingest.append_load(
                run,
                ingest.extract(run, exports_path, formats),
                published_path,
                shop.warehouse(),
                formats,
            )
        case "merge":
            ingest.merge_new_lines(
                run,
                ingest.extract(run, exports_path, formats),
                shop.warehouse(),
                formats,
            )
        case "upsert":
            ingest.upsert_invoices(
                run,
                ingest.extract(run, exports_path, formats),
                shop.warehouse(),
                formats,
            )


def _run_marts(shop: Workspace) -> DataFrame:
    """build the staging view and the six marts, and run their data tests"""
    args = shop.options
    results_path = shop.path("data_tests")
    return marts.build_marts(
        shop.spark, shop.warehouse().name, results_path, args.database, args.strict
    ).summary()


def _run_dashboards(shop: Workspace) -> DataFrame:
    """write the dashboard tables"""
    recommendations_df = conform_to_schema(
        shop.recommendations().read(), RECOMMENDATIONS
    )
    return dashboards.refresh_dashboards(
        shop.spark, shop.warehouse().name, recommendations_df, shop.path("dashboards")
    )


def _run_segment_migration(shop: Workspace) -> DataFrame:
    """write each customer's monthly segment, and count the transitions between segments"""
    return marts.track_segments(
        shop.spark, shop.warehouse().name, shop.path("monthly_segments")
    )


def _run_collaborative(shop: Workspace) -> DataFrame:
    """train ALS on the earlier purchases, save the model, and export the top five unpurchased products per customer"""
    return collaborative.recommend_from_purchases(
        shop.spark, shop.warehouse().name, shop.path("collaborative")
    )


def _run_recommend(shop: Workspace) -> DataFrame:
    """recommend products for the given customers using the model saved by the collaborative job"""
    recommender = Recommender.load(shop.spark, shop.path("collaborative/model"))
    return recommender.recommend(shop.options.customers, shop.options.top_n)


def _run_model_selection(shop: Workspace) -> DataFrame:
    """compare the ALS, hybrid and popularity models on one time-based split, and save the best models"""
    table_name = shop.warehouse().name
    return selection.select_best_recommender(
        shop.spark, table_name, shop.stop_words(), shop.path("selection")
    )


def _run_model_comparison(shop: Workspace) -> DataFrame:
    """compare the three collaborative filtering models on a time-based split"""
    return collaborative.compare_models(
        shop.spark, shop.warehouse().name, sample_size=shop.options.sample
    )


def _run_leave_one_out(shop: Workspace) -> DataFrame:
    """hold out each customer's latest purchase and measure how highly it ranks"""
    return collaborative.leave_one_out_evaluation(
        shop.spark, shop.warehouse().name, sample_size=shop.options.sample
    )


def _run_holdout(shop: Workspace) -> DataFrame:
    """evaluate the history-based hybrid model on a 90/10 holdout split, and save it"""
    return hybrid.evaluate_holdout(
        shop.spark, shop.warehouse().name, shop.stop_words(), shop.path("model")
    )


def _run_cross_validation(shop: Workspace) -> DataFrame:
    """run 3-fold cross-validation on the identity-based hybrid model, then refit on all invoice lines and save it"""
    return hybrid.cross_validate(
        shop.spark, shop.warehouse().name, shop.stop_words(), shop.path("model")
    )


def _run_tuning(shop: Workspace) -> DataFrame:
    """tune the hybrid model's hyperparameters, and save the best model"""
    return hybrid.tune_hybrid(
        shop.spark, shop.warehouse().name, shop.stop_words(), shop.path("model")
    )


def _score(shop: Workspace) -> None:
    """batch score with the saved hybrid model, writing to CSV and to the empty recommendations table"""
    model = HybridModel.load(shop.spark, shop.path("model"))
    publishing.batch_scoring(
        model, shop.path("recommendations_csv"), shop.recommendations()
    )


def _run_nightly(shop: Workspace) -> DataFrame:
    """merge new exports, then refresh the marts, the model, the recommendations and the dashboards"""
    outputs = nightly.NightlyOutputs(
        warehouse=shop.warehouse(),
        recommendations=shop.recommendations(),
        model_folder=shop.path("model"),
        csv_folder=shop.path("recommendations_csv"),
        dashboard_folder=shop.path("dashboards"),
        mart_database=shop.options.database,
    )
    exports_path = shop.options.exports
    strict = shop.options.strict
    formats = shop.options.date_forms
    return nightly.nightly_refresh(
        shop.run(),
        exports_path,
        shop.stop_words(),
        outputs,
        strict=strict,
        date_forms=formats,
    )


# Maps each job name to its handler and the options it accepts in addition to --root and --database.
JOBS: dict[str, tuple[Callable[[Workspace], DataFrame | None], Sequence[str]]] = {
    "ingest": (_run_ingest, ["--exports", "--date-forms", "--mode", "--run-id"]),
    "marts": (_run_marts, ["--strict"]),
    "dashboards": (_run_dashboards, []),
    "migration": (_run_segment_migration, []),
    "collaborative": (_run_collaborative, []),
    "recommend": (_run_recommend, ["--customers", "--top-n"]),
    "select": (_run_model_selection, ["--stop-words"]),
    "compare": (_run_model_comparison, ["--sample"]),
    "leave-one-out": (_run_leave_one_out, ["--sample"]),
    "holdout": (_run_holdout, ["--stop-words"]),
    "cross-validate": (_run_cross_validation, ["--stop-words"]),
    "tune": (_run_tuning, ["--stop-words"]),
    "score": (_score, []),
    "nightly": (
        _run_nightly,
        ["--exports", "--date-forms", "--run-id", "--stop-words", "--strict"],
    ),
}


def _build_parser() -> argparse.ArgumentParser:
    option_specs = {
        "--root": {
            "required": True,
            "help": "folder or URI of the tables, models and runs",
        },
        "--database": {
            "default": "retail",
            "help": "catalog database of the tables and views",
        },
        "--exports": {"required": True, "help": "folder of CSV exports"},
        "--date-forms": {
            "nargs": "+",
            "default": DEFAULT_TIMESTAMP_FORMATS,
            "help": "the dates' Spark datetime patterns",
        },
        "--customers": {
            "required": True,
            "nargs": "+",
            "type": int,
            "help": "customer ids",
        },
        "--top-n": {"type": int, "default": LIST_LENGTH, "help": "length of each list"},
        "--mode": {
            "choices": ["replace", "append", "merge", "upsert"],
            "default": "replace",
        },
        "--run-id": {
            "default": f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}",
            "help": "id of a stopped run to resume",
        },
        "--strict": {"action": "store_true", "help": "stop if a staging test fails"},
        "--sample": {"type": int, "help": "evaluate only so many customers"},
        "--stop-words": {
            "help": "Parquet table with a word column; by default Spark's English list"
        },
    }
    parser = argparse.ArgumentParser(prog="basketwise", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True)
    for name, (handler, job_options) in JOBS.items():
        job_parser = subparsers.add_parser(name, help=handler.__doc__)
        for option in ("--root", "--database", *job_options):
            job_parser.add_argument(option, **option_specs[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("basketwise").setLevel(logging.INFO)
    spark = build_session()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {args.database}")
    result_df = JOBS[args.job][0](Workspace(spark, args))
    if result_df is not None:
        result_df.show(50, truncate=False)
