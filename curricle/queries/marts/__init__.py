"""Data marts and study office reports."""

from pyspark.sql import DataFrame, SparkSession
from curricle.plans import marts, staging, work_lists
from curricle.plans.preview import Preview
from curricle.queries import defaults
from curricle.sources import feeds
from curricle.sources.landing import Landing
from curricle.warehouse import Table, Warehouse, tables

# The marts need only the discipline ID from each unit document.
_PRUNED_COLUMNS = {tables.UNIT_DISC: ["disc_list", "content_hash"]}


def mart_plan_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Count disciplines by plan and state, including how many have a description."""
    return _stored(
        tables.PLAN_STATUS_MART,
        _create_preview(spark, folder).read(tables.PLAN_STATUS_MART),
    )


def mart_unit_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each discipline's state, unit, description flag and editor count."""
    return _stored(tables.UNIT_STATUS_MART, _build_unit_statuses(spark, folder))


def mart_office_report(
    spark: SparkSession,
    folder: str,
    intake_year: int = 2022,
    link_prefix: str = "curriculum.example/work-program/",
) -> DataFrame:
    """Return each discipline in an intake's plans with its state, unit, markup counts, editors and link."""
    inputs = map(
        _create_preview(spark, folder).read,
        (tables.UP, tables.WP_UP, tables.UNIT_STATUS_MART, tables.WP_MARKUP),
    )
    return marts.office_report(*inputs, intake_year, link_prefix)


def mart_disciplines_by_year(
    spark: SparkSession,
    folder: str,
    academic_year: str = defaults.CURRENT_ACADEMIC_YEAR,
) -> DataFrame:
    """Return full details of each plan's disciplines for an academic year."""
    preview = Preview(Landing(spark, folder))
    plans = work_lists.listed_plans(preview.listings)
    snapshot = staging.build_year_snapshot(
        preview.landing.usable(feeds.PLAN_YEAR), plans, academic_year
    )
    return _stored(
        tables.YEAR_MART,
        marts.disciplines_by_year(snapshot, preview.read(tables.WP_DETAIL)),
    )


def count_missing_markup(
    spark: SparkSession, folder: str, intake_year: int = defaults.INTAKE_YEAR
) -> DataFrame:
    """Count the discipline codes in an intake's plans that are missing prerequisites or outcomes."""
    inputs = map(
        Preview(Landing(spark, folder)).read,
        (tables.WP_MARKUP, tables.WP_UP, tables.UP),
    )
    return marts.missing_markup(*inputs, intake_year)


def _create_preview(spark: SparkSession, folder: str, *extra_tables: Table) -> Preview:
    return Preview(Landing(spark, folder)).keep(
        tables.DIR_DISC, tables.UNIT_DISC, *extra_tables, without=_PRUNED_COLUMNS
    )


def _build_unit_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Build the unit status mart.

    The editor bridge does not depend on the staging tables, so it is parsed in parallel with them.
    """
    return _create_preview(spark, folder, tables.WP_EDITOR).read(
        tables.UNIT_STATUS_MART
    )


def _stored(mart: Table, rows: DataFrame) -> DataFrame:
    warehouse = Warehouse.scratch(rows.sparkSession)
    warehouse.replace(mart, rows)
    return warehouse.read(mart)
