"""Dashboard KPIs, their trends and their breakdowns by dimension."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from curricle.plans import dimensions, kpis, slices
from curricle.plans.preview import Preview
from curricle.queries.defaults import INTAKE_YEAR
from curricle.sources import feeds
from curricle.sources.landing import Landing
from curricle.vocabulary import REQUIRED_CREDITS
from curricle.warehouse import tables


def kpi_approved_plans(
    spark: SparkSession, folder: str, intake_year: int = INTAKE_YEAR
) -> DataFrame:
    """Return the share of an intake's study plans that are approved."""
    return kpis.approved_plans(
        _create_preview(spark, folder).read(tables.MY_UP), intake_year
    )


def kpi_incorrect_credits(
    spark: SparkSession,
    folder: str,
    intake_year: int = INTAKE_YEAR,
    required_credits: Mapping[str, int] = REQUIRED_CREDITS,
) -> DataFrame:
    """Return the count and share of an intake's study plans with an incorrect credit total for their degree."""
    return kpis.incorrect_credits(
        _create_preview(spark, folder).read(tables.MY_UP), intake_year, required_credits
    )


def kpi_annotation_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily share of disciplines that have a description."""
    return kpis.annotation_trend(_create_preview(spark, folder).discipline_states())


def kpi_markup_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily share of discipline codes that list both prerequisites and outcomes."""
    return kpis.markup_trend(_create_preview(spark, folder).read(tables.DISC_ANNOT))


def kpi_approval_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily discipline counts by state and the approval rate."""
    return kpis.approval_trend(_create_preview(spark, folder).discipline_states())


def kpi_plan_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each change to a plan's status or credit total, with the old and new values."""
    return kpis.plan_changes(_create_preview(spark, folder).read(tables.MY_UP))


def kpi_discipline_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each change to a discipline's status or description, deduplicated across plans."""
    return kpis.discipline_changes(_create_preview(spark, folder).discipline_states())


def kpi_plans_by_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Return plan approval and credit KPIs per intake, overall and by level, programme, unit and academic year."""
    preview = _create_preview(spark, folder)
    return slices.plans_by_slice(
        preview.read(tables.MY_UP),
        preview.read(tables.UP),
        _get_latest_year_polls(preview),
    )


def kpi_disciplines_by_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Return discipline approval and description KPIs overall, by teaching unit and by four plan dimensions."""
    preview = (
        _create_preview(spark, folder)
        .keep(tables.DIR_DISC, tables.UNIT_DISC)
        .keep(tables.WP)
    )
    return slices.disciplines_by_slice(
        preview.read(tables.WP), _build_memberships(preview)
    )


def kpi_trend_by_unit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the weekly approval rate and description coverage of each unit's disciplines."""
    preview = _create_preview(spark, folder)
    return kpis.trend_by_group(
        preview.discipline_states(),
        dimensions.get_latest_teaching_units(preview.read(tables.UNIT_DISC)),
    )


def kpi_trend_by_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly discipline approval and description KPIs for each group in `kpi_disciplines_by_slice`.

    A discipline's current group memberships apply to all weeks.
    """
    preview = _create_preview(spark, folder).keep(tables.DIR_DISC, tables.UNIT_DISC)
    return kpis.trend_by_group(preview.discipline_states(), _build_memberships(preview))


def kpi_trend_by_direction(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly discipline approval and description KPIs per direction and intake, registered or not."""
    preview = _create_preview(spark, folder).keep(tables.DIR_DISC)
    return kpis.trend_by_direction(
        preview.discipline_states(), preview.read(tables.DIRS)
    )


def kpi_trend_by_editor(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly discipline approval and description KPIs per editor, including former editors."""
    preview = _create_preview(spark, folder)
    return kpis.trend_by_editor(
        preview.discipline_states(),
        *map(preview.read, (tables.WP_EDITOR, tables.EDITORS))
    )


def kpi_discipline_trend_by_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly approval and description KPIs for the disciplines in each plan as of that week."""
    return kpis.discipline_trend_by_plan(
        _create_preview(spark, folder).read(tables.DIR_DISC)
    )


def kpi_plan_trend(
    spark: SparkSession, folder: str, intake_year: int = INTAKE_YEAR
) -> DataFrame:
    """Return the daily rates of approval and of incorrect credit totals for an intake's plans."""
    return kpis.plan_trend(
        _create_preview(spark, folder).read(tables.MY_UP), intake_year
    )


def _create_preview(spark: SparkSession, folder: str) -> Preview:
    return Preview(Landing(spark, folder))


def _get_latest_year_polls(preview: Preview) -> DataFrame:
    return preview.landing.newest(feeds.PLAN_YEAR, "plan_id", "academic_year")


def _build_memberships(preview: Preview) -> DataFrame:
    inputs = map(preview.read, (tables.WP, tables.WP_UP, tables.UP))
    return slices.build_discipline_memberships(*inputs, _get_latest_year_polls(preview))
