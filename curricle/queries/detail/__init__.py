"""Queries that write each detail-layer table to an empty warehouse and read it back."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from curricle.jobs import detail
from curricle.plans import dimensions, quality
from curricle.plans.preview import Preview
from curricle.queries.defaults import SECOND_QUARTER_START
from curricle.sources import feeds
from curricle.sources.landing import Landing
from curricle.warehouse import Table, Warehouse, tables


def plan_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return plan status and credit total changes per direction, as captured by daily loads from staging."""
    warehouse = Warehouse.scratch(spark)
    detail.extend_plan_history(
        warehouse, Preview(Landing(spark, folder)), replay_days=True
    )
    return warehouse.read(tables.MY_UP).drop("id")


def discipline_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return discipline status and description changes per direction, as captured by daily loads from staging."""
    warehouse = Warehouse.scratch(spark)
    detail.extend_discipline_history(
        warehouse, Preview(Landing(spark, folder)), replay_days=True
    )
    return warehouse.read(tables.DISC).drop("id")


def dim_states_and_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Build the two static dimensions and count the disciplines or plans that ever used each entry."""
    landing = Landing(spark, folder)
    warehouse = Warehouse.scratch(spark)
    static_dimensions = (tables.STATES, tables.LEVELS)
    detail.rebuild_tables(warehouse, warehouse, *static_dimensions)
    return quality.count_vocabulary_usage(
        *map(warehouse.read, static_dimensions),
        landing.contents(feeds.PLAN_LIST),
        landing.contents(feeds.PLAN_DETAIL)
    )


def dim_directions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest registry id and title for each direction and intake year."""
    return _rebuild_table(spark, folder, tables.DIRS)


def dim_units(spark: SparkSession, folder: str) -> DataFrame:
    """Return each teaching unit with its latest staged title."""
    return _rebuild_table(spark, folder, tables.UNITS)


def dim_editors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each editor with their latest staged details."""
    return _rebuild_table(spark, folder, tables.EDITORS)


def dim_fields_of_study(spark: SparkSession, folder: str) -> DataFrame:
    """Map each field-of-study number to its id."""
    return _rebuild_table(spark, folder, tables.FIELDS_OF_STUDY)


def dim_plans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each registry plan with its field of study, unit and degree level resolved to ids."""
    return _rebuild_table(spark, folder, tables.UP)


def dim_disciplines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each discipline with its latest code, title, description, state and teaching unit."""
    return _rebuild_table(spark, folder, tables.WP)


def dim_markup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest prerequisites and outcomes for each discipline code, with their counts."""
    return _rebuild_table(spark, folder, tables.WP_MARKUP)


def bridge_plan_disciplines(spark: SparkSession, folder: str) -> DataFrame:
    """Build the bridge table linking each plan, by registry id, to its current disciplines."""
    return _rebuild_table(spark, folder, tables.WP_UP)


def bridge_discipline_editors(spark: SparkSession, folder: str) -> DataFrame:
    """Build the bridge table linking each discipline to its past and current editors."""
    return _rebuild_table(spark, folder, tables.WP_EDITOR)


def upsert_editors(
    spark: SparkSession, folder: str, split: date = SECOND_QUARTER_START
) -> DataFrame:
    """Upsert a second batch into the editor dimension and return each row with its merge action."""
    warehouse = Warehouse.scratch(spark)
    existing, incoming = (
        dimensions.get_latest_editors(batch.usable(feeds.UNIT))
        for batch in Landing(spark, folder).split(split)
    )
    warehouse.replace(tables.EDITORS, existing)
    actions = detail.merge_editors(warehouse, incoming)
    return warehouse.read(tables.EDITORS).join(actions, "id")


def _rebuild_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    detail.validate_and_replace(
        warehouse, table, Preview(Landing(spark, folder)).read(table)
    )
    return warehouse.read(table)
