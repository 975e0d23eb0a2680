"""Load, check and query a product-review warehouse."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom import catalog, schemas
from starloom.functions.dates import instant
from starloom.plans import publishing
from starloom.plans.daily_run import StepFailed, run_warehouse
from starloom.plans.landing import land_review_files
from starloom.plans.ledger import TOTALS
from starloom.plans.reconciliation import reconcile_fact
from starloom.plans.warehouse import Warehouse
from starloom.sentiment.batches import get_default_scorer, enrich_batched
from starloom.sentiment.keywords import Labeller, with_keyword_sentiment
from starloom.sentiment.polarity import Lexicon
from starloom.sentiment.relabelling import repair_labels
from starloom.session import build_session
from starloom.sources import seller_files
from starloom.streaming.loads import IntradayLoad, ProductIngestion, ReviewIngestion

log = logging.getLogger("starloom")


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    options = _build_parser().parse_args(arguments)
    try:
        options.command(options)
    except StepFailed as stop:
        log.error("%s: %s", stop, stop.__cause__)
        log.error(
            "To resume, run again with --run-time %s", options.run_time.isoformat()
        )
        return 1
    return 0


def run(options: argparse.Namespace) -> None:
    """Do the daily run: land both feeds, rebuild the star and check it."""
    spark = build_session()
    warehouse = run_warehouse(
        spark,
        options.reviews,
        options.products,
        options.warehouse,
        options.run_time,
        labeller=_build_labeller(spark, options),
        multi_line=not options.single_line,
        retry_delay_seconds=options.retry_delay,
    )
    ledger = warehouse.table("run_ledger").read()
    for totals in ledger.filter(
        ledger["run_at"] == instant(options.run_time)
    ).collect():
        log.info(
            "%s: %s",
            totals["feed"],
            ", ".join(f"{totals[name]} {name}" for name in TOTALS),
        )
    for check in (
        warehouse.table("quality_report").read().filter("NOT passed").collect()
    ):
        log.warning("%s.%s fails %s in %d cases", *check[:4])


def follow(options: argparse.Namespace) -> None:
    """Carry only the files that arrived since the last call into the star."""
    spark = build_session()
    warehouse = Warehouse(spark, options.warehouse)
    labeller = _build_labeller(spark, options)
    limit = options.max_batch_bytes
    load = IntradayLoad(
        ReviewIngestion(warehouse, options.review_header.split(","), labeller, limit),
        ProductIngestion(warehouse, options.product_header.split(","), limit),
    )
    load.catch_up(options.reviews, options.products)


def sellers(options: argparse.Namespace) -> None:
    """Land review files with differing headers, each wholly or not at all."""
    spark = build_session()
    warehouse = Warehouse(spark, options.warehouse)
    files = seller_files.scan_files(spark, options.reviews)
    outcomes = warehouse.review_file_outcomes
    land_review_files(
        warehouse.landed_reviews, outcomes, files, _build_labeller(spark, options)
    )
    _write_or_show(outcomes.read(), options)


def repair(options: argparse.Namespace) -> None:
    """Label the reviews that failed scorer calls left without a label."""
    spark = build_session()
    _write_or_show(
        repair_labels(
            Warehouse(spark, options.warehouse), _build_labeller(spark, options)
        ),
        options,
    )


def reconcile(options: argparse.Namespace) -> None:
    """Compare the fact with a full build from landing, and mend what differs."""
    _write_or_show(
        reconcile_fact(Warehouse(build_session(), options.warehouse)), options
    )


def publish(options: argparse.Namespace) -> None:
    """Write the star as plain Parquet tables for other tools."""
    publishing.publish(Warehouse(build_session(), options.warehouse), options.to)


def sql(options: argparse.Namespace) -> None:
    """Query the warehouse tables by name."""
    spark = build_session()
    Warehouse(spark, options.warehouse).register_views()
    _write_or_show(spark.sql(options.statement), options)


def job(options: argparse.Namespace) -> None:
    """Run a ready-made job on a data folder or a warehouse."""
    _write_or_show(catalog.jobs()[options.name](build_session(), options.data), options)


def jobs(_: argparse.Namespace) -> None:
    """List the ready-made jobs."""
    for name, function in catalog.jobs().items():
        print(f"{name}: {inspect.getdoc(function).splitlines()[0]}")


def _build_labeller(spark: SparkSession, options: argparse.Namespace) -> Labeller:
    if options.lexicon:
        return Lexicon(spark.read.parquet(options.lexicon)).score
    name, scorer = get_default_scorer()
    if options.keywords or name == "keyword":
        return with_keyword_sentiment
    return partial(enrich_batched, scorer=scorer)


def _write_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.show, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(function: Callable, *option_groups: Callable) -> Callable:
        subparser = commands.add_parser(function.__name__, help=function.__doc__)
        subparser.set_defaults(command=function)
        for add_group in option_groups:
            add_group(subparser)
        return subparser.add_argument

    option = command(run, _add_load_options, _add_product_folder)
    option(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now(timezone.utc).replace(microsecond=0),
        help="names the run, in UTC (default: now); repeat it to resume a stopped run",
    )
    option(
        "--retry-delay",
        type=float,
        default=300,
        help="seconds before a failed step is retried",
    )
    option(
        "--single-line",
        action="store_true",
        help="no cell has a line break: split large files",
    )

    option = command(follow, _add_load_options, _add_product_folder)
    option("--review-header", default=",".join(schemas.RAW_REVIEW_COLUMNS))
    option("--product-header", default=",".join(schemas.RAW_PRODUCT_COLUMNS))
    option(
        "--max-batch-bytes",
        type=int,
        help="take a backlog in batches of about this size",
    )

    command(sellers, _add_load_options, _add_output_options)
    command(repair, _add_warehouse, _add_scorer_options, _add_output_options)
    command(reconcile, _add_warehouse, _add_output_options)

    option = command(publish, _add_warehouse)
    option("--to", required=True, help="the folder that gets one subfolder per table")

    option = command(sql, _add_warehouse, _add_output_options)
    option("statement")

    option = command(job, _add_output_options)
    option(
        "name", choices=catalog.jobs(), metavar="name", help="see the command `jobs`"
    )
    option("--data", required=True, help="a data folder or a warehouse's folder")

    command(jobs)
    return parser


def _add_load_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--reviews", required=True, help="folder of review CSV files")
    _add_warehouse(parser)
    _add_scorer_options(parser)


def _add_warehouse(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--warehouse", required=True, help="the warehouse's folder")


def _add_scorer_options(parser: argparse.ArgumentParser) -> None:
    scorer = parser.add_mutually_exclusive_group()
    scorer.add_argument(
        "--lexicon", help="label by this Parquet table of word polarities"
    )
    scorer.add_argument(
        "--keywords", action="store_true", help="ignore an installed TextBlob"
    )


def _add_product_folder(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--products", required=True, help="folder of product CSV files")


def _add_output_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="otherwise print this many rows"
    )
