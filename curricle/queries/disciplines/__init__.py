"""Queries on disciplines, their editors and their skill dependencies."""

from pyspark.sql import DataFrame, SparkSession

from curricle.plans import dimensions, disciplines, editors
from curricle.plans.preview import Preview
from curricle.queries.defaults import CURRENT_ACADEMIC_YEAR, NEXT_ACADEMIC_YEAR
from curricle.sources.feeds import MARKUP, PLAN_LIST, PLAN_YEAR
from curricle.sources.landing import Landing
from curricle.warehouse import Warehouse, tables


def discipline_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Report the number of transitions and the days to transition for each pair of discipline states."""
    return disciplines.status_transitions(Landing(spark, folder).usable(PLAN_LIST))


def review_backlog_by_unit(
    spark: SparkSession, folder: str, limit_per_unit: int = 5
) -> DataFrame:
    """Return each unit's disciplines that have been in review or rework the longest."""
    landing = Landing(spark, folder)
    return disciplines.review_backlog(
        landing.usable(PLAN_LIST), _get_teaching_units(landing), limit_per_unit
    )


def academic_year_comparison(
    spark: SparkSession,
    folder: str,
    current_year: str = CURRENT_ACADEMIC_YEAR,
    next_year: str = NEXT_ACADEMIC_YEAR,
) -> DataFrame:
    """Report each unit's retained, dropped and added disciplines from one academic year to the next."""
    landing = Landing(spark, folder)
    polls = landing.newest(PLAN_YEAR, "plan_id", "academic_year")
    return disciplines.compare_academic_years(
        polls, _get_teaching_units(landing), current_year, next_year
    )


def unmet_prerequisites(spark: SparkSession, folder: str) -> DataFrame:
    """Find disciplines that require skills not taught by any other discipline in the same plan."""
    landing = Landing(spark, folder)
    return disciplines.unmet_prerequisites(
        landing.newest(PLAN_LIST, "plan_id"), landing.newest(MARKUP, "wp_id")
    )


def prerequisite_stages(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the earliest stage at which each discipline can be taken, based on required and taught skills."""
    return disciplines.prerequisite_stages(
        Landing(spark, folder).newest(MARKUP, "wp_id")
    )


def approx_disciplines_by_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each intake's distinct discipline count per month and overall from stored monthly sketches."""
    warehouse = Warehouse.scratch(spark)
    sketches = disciplines.monthly_sketches(Landing(spark, folder).usable(PLAN_LIST))
    warehouse.replace(tables.DISCIPLINE_SKETCHES, sketches)
    return disciplines.estimate_from_sketches(
        warehouse.read(tables.DISCIPLINE_SKETCHES)
    )


def editor_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Report each editor's discipline count, plan count and outstanding work."""
    preview = Preview(Landing(spark, folder)).keep(tables.DIR_DISC, tables.UNIT_DISC)
    preview.keep(tables.WP_EDITOR, tables.WP_UP)
    return editors.workload(
        *map(preview.read, (tables.WP_EDITOR, tables.WP, tables.WP_UP))
    )


def editor_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Group editors into teams: the connected components formed by shared disciplines."""
    return editors.teams(
        Preview(Landing(spark, folder)).keep(tables.WP_EDITOR).read(tables.WP_EDITOR)
    )


def _get_teaching_units(landing: Landing) -> DataFrame:
    return dimensions.get_latest_teaching_units(Preview(landing).read(tables.UNIT_DISC))
