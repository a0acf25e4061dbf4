"""Initial staging loads into an empty warehouse, and table maintenance across incremental loads."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from curricle.jobs.backfill import backfill
from curricle.jobs.ingest import QUARANTINED, Loads
from curricle.plans.change_logs import PLAN_DETAILS
from curricle.queries.defaults import (
    CURRENT_ACADEMIC_YEAR,
    NEXT_ACADEMIC_YEAR,
    SECOND_QUARTER_START,
)
from curricle.sources import feeds
from curricle.sources.landing import Landing
from curricle.warehouse import Table, Warehouse, tables

NUMBERED_POLLS = Table(
    "stg.numbered_plan_polls",
    "id bigint, fetch_id bigint, plan_id bigint, delivery int",
    id_order=feeds.POLL_ORDER,
    gapless=True,
)


def load_plan_disciplines(spark: SparkSession, folder: str) -> DataFrame:
    """Load the plan listing history, with one version per change to a plan's directions or disciplines."""
    return _load_and_read_table(
        spark, folder, tables.DIR_DISC, Loads.plan_disciplines
    ).drop("id")


def load_unit_disciplines(spark: SparkSession, folder: str) -> DataFrame:
    """Load each unit's distinct discipline documents, keeping the first occurrence."""
    return _load_and_read_table(spark, folder, tables.UNIT_DISC, Loads.unit_disciplines)


def load_plan_details(spark: SparkSession, folder: str) -> DataFrame:
    """Load the history of listed plans, with one version per change to status, credit total or directions."""
    return _load_and_read_table(spark, folder, tables.OP_DIR, Loads.plan_details).drop(
        "id"
    )


def load_annotations(spark: SparkSession, folder: str) -> DataFrame:
    """Load the history of listed discipline codes, with one version per change to prerequisites or outcomes."""
    return _load_and_read_table(
        spark, folder, tables.DISC_ANNOT, Loads.annotations
    ).drop("id")


def load_evaluation_tools(spark: SparkSession, folder: str) -> DataFrame:
    """Load the assessment tools from the latest crawl of each listing."""
    return _load_and_read_table(
        spark, folder, tables.EVALUATION_TOOLS, Loads.evaluation_tools
    )


def load_plan_descriptions(
    spark: SparkSession, folder: str, registry_id: int | None = None
) -> DataFrame:
    """Load the latest registry description for each currently listed plan, or only for `registry_id`."""
    return _load_and_read_table(
        spark, folder, tables.UP_DESCRIPTION, Loads.plan_descriptions, registry_id
    ).drop("fetch_id")


def load_plan_blocks(
    spark: SparkSession, folder: str, registry_ids: list[int] | None = None
) -> DataFrame:
    """Load all registry records for the currently listed plans, including their discipline blocks."""
    records = _load_and_read_table(
        spark, folder, tables.UP_ISU, Loads.plan_blocks, registry_ids
    )
    return records.select(
        "fetch_id",
        "position",
        "id",
        "edu_program_name",
        "selection_year",
        "disciplines_blocks",
        "block_count",
    )


def load_programs_by_year(
    spark: SparkSession, folder: str, academic_year: str = NEXT_ACADEMIC_YEAR
) -> DataFrame:
    """Load each plan's distinct discipline documents for an academic year, keeping the first occurrence."""
    return _load_and_read_table(
        spark, folder, tables.WP_BY_YEAR, Loads.programs_by_year, academic_year
    )


def load_disciplines_by_year(
    spark: SparkSession, folder: str, academic_year: str = CURRENT_ACADEMIC_YEAR
) -> DataFrame:
    """Load each listed plan's disciplines for an academic year from its latest poll."""
    return _load_and_read_table(
        spark, folder, tables.DISC_BY_YEAR, Loads.disciplines_by_year, academic_year
    ).drop("snapshot")


def load_discipline_details(spark: SparkSession, folder: str) -> DataFrame:
    """Load the latest full record for each listed discipline."""
    return _load_and_read_table(
        spark, folder, tables.WP_DETAIL, Loads.discipline_details
    )


def incremental_plan_details(
    spark: SparkSession, folder: str, split_date: date = SECOND_QUARTER_START
) -> DataFrame:
    """Load plan polls in two runs and return each poll's outcome: stored, unchanged or late."""
    landing = Landing(spark, folder)
    warehouse = Warehouse.scratch(spark)
    _load_details_in_two_runs(landing, warehouse, split_date)
    outcomes = warehouse.read(tables.outcomes_table(tables.OP_DIR)).where(
        col("outcome") != QUARANTINED
    )
    return (
        landing.rows(feeds.PLAN_DETAIL)
        .select("fetch_id", "plan_id")
        .distinct()
        .join(outcomes, "fetch_id")
    )


def backfill_plan_details(
    spark: SparkSession, folder: str, split_date: date = SECOND_QUARTER_START
) -> DataFrame:
    """Backfill a plan history loaded in two runs and return the inserted and deleted versions."""
    landing = Landing(spark, folder)
    warehouse = Warehouse.scratch(spark)
    _load_details_in_two_runs(landing, warehouse, split_date)
    return backfill(landing, warehouse, PLAN_DETAILS).withColumnRenamed(
        "constr_id", "plan_id"
    )


def assign_row_ids(
    spark: SparkSession, folder: str, split_date: date = SECOND_QUARTER_START
) -> DataFrame:
    """Append plan polls to a table in two batches and return them with their consecutive row IDs."""
    warehouse = Warehouse.scratch(spark)
    for batch_number, batch in enumerate(
        Landing(spark, folder).split(split_date), start=1
    ):
        polls = (
            batch.usable(feeds.PLAN_DETAIL)
            .select("plan_id", *feeds.POLL_ORDER)
            .distinct()
        )
        warehouse.append(
            NUMBERED_POLLS, polls.withColumn("delivery", lit(batch_number))
        )
    return warehouse.read(NUMBERED_POLLS).select(
        "fetch_id", "plan_id", "delivery", col("id").alias("row_id")
    )


def _load_and_read_table(
    spark: SparkSession, folder: str, table: Table, load: Callable, *args: object
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    load(Loads(Landing(spark, folder), warehouse), *args)
    return warehouse.read(table).drop("content_hash")


def _load_details_in_two_runs(
    landing: Landing, warehouse: Warehouse, split_date: date
) -> None:
    for batch in landing.split(split_date):
        Loads(batch, warehouse).plan_details(listed_only=False)
