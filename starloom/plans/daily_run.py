"""The scheduler-agnostic daily pipeline, from both CSV feeds to a quality-checked star schema."""

import json
import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.filesystem import FileSystem
from starloom.functions.dates import to_utc
from starloom.plans import dimensions, fact, ledger, staging
from starloom.plans.calendar import build_date_dimension
from starloom.plans.warehouse import HISTORY_TABLES, Warehouse
from starloom.quality.suite import check_warehouse
from starloom.sentiment.keywords import Labeller, with_keyword_sentiment
from starloom.session import run_concurrently
from starloom.sources import feeds

log = logging.getLogger(__name__)


class StepFailed(RuntimeError):
    """Raised when a step fails twice. Rerunning with the same run time resumes from that step."""

    def __init__(self, step: str) -> None:
        self.step = step
        super().__init__(f"The step {step} failed twice; later steps were not started")


@dataclass(frozen=True)
class DailyRun:
    """A pipeline run, identified by its `run_time`. An empty input folder means no new data.

    Each step writes atomically and is then checkpointed under `_runs/` in the warehouse. Steps are
    idempotent, so a crash between the write and the checkpoint is also safe to recover from.
    """

    warehouse: Warehouse
    review_folder: str
    product_folder: str
    run_time: datetime
    labeller: Labeller = with_keyword_sentiment
    multi_line: bool = True
    retry_delay_seconds: float = 0

    def execute(self) -> None:
        """Run all pending steps. Steps within a stage are independent and run concurrently."""
        stages = [
            [self.land_reviews, self.land_products],
            [self.stage_reviews, self.stage_products],
            [self.snapshot_products, self.snapshot_reviewers, self.build_calendar],
            [self.load_fact],
            [self.record_ledger],
            [self.check_quality],
        ]
        self._note_start()
        for steps in stages:
            run_concurrently(
                self.warehouse.spark, *[partial(self._complete, step) for step in steps]
            )

    def finished_steps(self) -> list[str]:
        """Return the names of the steps checkpointed for this run time."""
        return [
            name
            for name in self._files().names(self._journal)
            if not name.startswith(".")
        ]

    def land_reviews(self) -> None:
        """Ingest new reviews from the review folder, and store the load totals and rejected rows."""
        self._load.land_reviews(
            self._scan(feeds.scan_reviews, self.review_folder), self.labeller
        )

    def land_products(self) -> None:
        """Ingest new products from the product folder, and store the load totals and rejected rows."""
        self._load.land_products(self._scan(feeds.scan_products, self.product_folder))

    def stage_reviews(self) -> None:
        """Refresh the staged reviews table."""
        staging.refresh_staged_reviews(self.warehouse)

    def stage_products(self) -> None:
        """Refresh the staged products table."""
        staging.refresh_staged_products(self.warehouse)

    def snapshot_products(self) -> None:
        """Update the product dimension as of the run time."""
        products = self.warehouse.staged_products.read()
        dimensions.snapshot_products(
            self.warehouse.dim_product, products, self.run_time
        )

    def snapshot_reviewers(self) -> None:
        """Update the reviewer dimension as of the run time."""
        reviews = self.warehouse.staged_reviews.read()
        dimensions.snapshot_reviewers(
            self.warehouse.dim_reviewer, reviews, self.run_time
        )

    def build_calendar(self) -> None:
        """Rebuild the date dimension."""
        self.warehouse.calendar.replace(build_date_dimension(self.warehouse.spark))

    def load_fact(self) -> None:
        """Load all reviews landed or updated since the last load into the fact table."""
        fact.follow_landing(self.warehouse.fact, self.warehouse.landed_reviews)

    def record_ledger(self) -> None:
        """Record what this run loaded and changed in the audit ledger."""
        ledger.record_run(
            self._load, json.loads(self._files().read_text(self._start_note))
        )

    def check_quality(self) -> None:
        """Run all data quality checks and store the results. Failed checks do not block the run."""
        check_warehouse(self.warehouse)

    @property
    def _load(self) -> ledger.Load:
        load_name = f"{to_utc(self.run_time):%Y%m%dT%H%M%S.%f}"
        return ledger.Load(self.warehouse, load_name, self.run_time)

    @property
    def _journal(self) -> str:
        return f"{self.warehouse.location}/_runs/{self._load.name}"

    @property
    def _start_note(self) -> str:
        return f"{self._journal}/.versions_at_start"

    def _note_start(self) -> None:
        if not self._files().exists(self._start_note):
            tables = self.warehouse.core_tables()
            start_versions = {
                name: tables[name].version().number for name in HISTORY_TABLES
            }
            self._files().create_text(self._start_note, json.dumps(start_versions))

    def _files(self) -> FileSystem:
        return FileSystem(self.warehouse.spark, self.warehouse.location)

    def _scan(self, scan_fn: Callable, folder: str) -> DataFrame:
        return scan_fn(
            self.warehouse.spark,
            folder,
            self.run_time,
            self.multi_line,
            may_be_empty=True,
        )

    def _complete(self, step: Callable[[], None]) -> None:
        step_name = step.__name__
        if step_name in self.finished_steps():
            log.info("Step %s was finished before", step_name)
            return
        try:
            step()
        except Exception as error:
            log.warning("Step %s failed and is tried once more: %s", step_name, error)
            time.sleep(self.retry_delay_seconds)
            try:
                step()
            except Exception as retry_error:
                raise StepFailed(step_name) from retry_error
        self._files().create_text(f"{self._journal}/{step_name}", "")
        log.info("Step %s finished", step_name)


def run_warehouse(
    spark: SparkSession,
    review_folder: str,
    product_folder: str,
    location: str,
    run_time: datetime,
    **options,
) -> Warehouse:
    """Run or resume the load for `run_time`, creating any missing tables.

    `options` are passed through to `DailyRun`.
    """
    warehouse = Warehouse(spark, location)
    DailyRun(warehouse, review_folder, product_folder, run_time, **options).execute()
    return warehouse
