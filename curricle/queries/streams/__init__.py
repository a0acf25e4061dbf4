"""Queries that run each stream over all landed data and read its output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from curricle.sources.landing import Landing
from curricle.streaming import disciplines, health, study_plans
from curricle.streaming.follower import Follower
from curricle.warehouse import Table, Warehouse


def stream_plan_changes(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the change history of each plan's status, credit total and directions."""
    versions = _run_stream_to_completion(
        spark,
        folder,
        warehouse,
        study_plans.follow_plan_changes,
        study_plans.PLAN_VERSIONS,
    )
    return versions.withColumnRenamed("constr_id", "plan_id").drop("content_hash")


def stream_unit_disciplines(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count the distinct documents stored for each unit and discipline."""
    documents = _run_stream_to_completion(
        spark,
        folder,
        warehouse,
        disciplines.follow_unit_disciplines,
        disciplines.UNIT_DOCUMENTS,
    )
    return documents.groupBy(col("faculty_id").alias("unit_id"), "wp_id").agg(
        count("*").alias("documents")
    )


def stream_current_disciplines(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return each discipline's latest state with its first-seen and last-seen timestamps."""
    start_stream = disciplines.follow_current_disciplines
    table = disciplines.CURRENT_DISCIPLINES
    return _run_stream_to_completion(
        spark, folder, warehouse, start_stream, table
    ).drop("fetch_id", "position")


def stream_plan_kpis(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count plans, approved plans and incorrect credit totals per intake year and qualification."""
    return _run_stream_to_completion(
        spark, folder, warehouse, study_plans.follow_plan_kpis, study_plans.PLAN_KPIS
    )


def stream_fetch_health(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Summarize discipline request outcomes by hour."""
    return _run_stream_to_completion(
        spark, folder, warehouse, health.follow_fetch_health, health.FETCH_HEALTH
    )


def _run_stream_to_completion(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse | None,
    start_stream: Callable[[Follower], StreamingQuery],
    table: Table,
) -> DataFrame:
    """Run a stream and read its output table, resuming from its checkpoint if it has run in `warehouse` before."""
    warehouse = warehouse or Warehouse.scratch(spark)
    start_stream(Follower(Landing(spark, folder), warehouse)).awaitTermination()
    return warehouse.read(table)
