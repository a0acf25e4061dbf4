"""Scheduled jobs run against an empty warehouse, each returning a summary of the resulting tables."""

from collections.abc import Iterable, Sequence
from datetime import date, datetime, time
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from curricle.jobs import detail, ingest
from curricle.jobs.drill import ingest_with_injected_failure
from curricle.jobs.restatement import restate
from curricle.queries import defaults
from curricle.session import in_parallel
from curricle.sources.landing import Landing
from curricle.vocabulary import APPROVED, STATE_NAMES
from curricle.warehouse import Table, Warehouse, tables


def daily_ingest_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run nightly ingestion and report each table's row and key counts, latest timestamp and invalid source rows."""
    warehouse = Warehouse.scratch(spark)
    ingest.run_ingestion(Landing(spark, folder), warehouse)
    return ingest.summarize_ingestion(warehouse)


def daily_detail_run(
    spark: SparkSession, folder: str, first_run: date = defaults.SECOND_QUARTER_START
) -> DataFrame:
    """Return detail table row counts after a run at the start of `first_run` and after a run over all staged data."""
    warehouse = Warehouse.scratch(spark)
    loads = ingest.Loads(Landing(spark, folder), warehouse)
    in_parallel(
        spark, loads.plan_disciplines, loads.unit_disciplines, loads.plan_details
    )
    counts = []
    for run_number, staged_before in enumerate(
        (datetime.combine(first_run, time.min), None), start=1
    ):
        detail.run_detail(warehouse, staged_before)
        run_counts = _snapshot_row_counts(
            warehouse, (*detail.DIMENSIONS, *detail.HISTORIES)
        )
        counts.append(run_counts.select(lit(run_number).alias("run"), "*"))
    return reduce(DataFrame.union, counts)


def ingest_resume_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Return committed row counts after ingestion fails mid-write, after it resumes and after a rerun."""
    landing = Landing(spark, folder)
    warehouse = Warehouse.scratch(spark)

    def count_committed_rows(phase: str) -> DataFrame:
        return _snapshot_row_counts(warehouse, ingest.NIGHTLY_FEEDS).select(
            lit(phase).alias("phase"), "*"
        )

    ingest_with_injected_failure(landing, warehouse, stop_in=tables.OP_DIR)
    counts = count_committed_rows("stopped")
    for phase in ("resumed", "replayed"):
        ingest.run_ingestion(landing, warehouse)
        counts = counts.union(count_committed_rows(phase))
    return counts


def ingest_successive_deliveries(
    spark: SparkSession,
    folder: str,
    cutoffs: Sequence[date] = defaults.DELIVERY_CUTOFFS,
) -> DataFrame:
    """Run ingestion at each cutoff and then over all data, returning each poll's outcome and run."""
    warehouse = Warehouse.scratch(spark)
    for cutoff in (*cutoffs, None):
        ingest.run_ingestion(Landing(spark, folder, loaded_before=cutoff), warehouse)
    return ingest.get_poll_outcomes(warehouse)


def _snapshot_row_counts(
    warehouse: Warehouse, target_tables: Iterable[Table], *extra_aggregates: Column
) -> DataFrame:
    """Count the rows in each table's current snapshot. Later writes do not affect the result."""
    aggregates = (count("*").alias("row_count"), *extra_aggregates)
    counts = (
        warehouse.read(table).agg(lit(table.name).alias("table_name"), *aggregates)
        for table in target_tables
    )
    return reduce(DataFrame.union, counts)
