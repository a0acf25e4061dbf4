"""Table lineage: the upstream tables of each dimension, bridge and parameterless mart."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from curricle.plans import dimensions, marts
from curricle.warehouse import Table, tables


class TableSource(Protocol):
    """Interface for reading tables from the warehouse or a preview of it."""

    spark: SparkSession

    def read(self, table: Table) -> DataFrame: ...


# Maps each table to its builder function, followed by its input tables in argument order.
TABLE_BUILDERS = {
    tables.STATES: (dimensions.states,),
    tables.LEVELS: (dimensions.levels,),
    tables.DIRS: (dimensions.directions, tables.DIR_DISC),
    tables.UNITS: (dimensions.units, tables.UNIT_DISC),
    tables.EDITORS: (dimensions.editors, tables.UNIT_DISC),
    tables.FIELDS_OF_STUDY: (dimensions.fields_of_study, tables.OP_DIR),
    tables.WP: (dimensions.disciplines, tables.DIR_DISC, tables.UNIT_DISC),
    tables.WP_MARKUP: (dimensions.markup, tables.DISC_ANNOT),
    tables.WP_UP: (dimensions.plan_disciplines, tables.DIR_DISC),
    tables.WP_EDITOR: (dimensions.discipline_editors, tables.UNIT_DISC),
    tables.UP: (
        dimensions.plans,
        tables.UP_DESCRIPTION,
        tables.FIELDS_OF_STUDY,
        tables.UNITS,
        tables.LEVELS,
    ),
    tables.PLAN_STATUS_MART: (
        marts.plan_statuses,
        tables.UP,
        tables.WP_UP,
        tables.WP,
        tables.UNITS,
    ),
    tables.UNIT_STATUS_MART: (
        marts.unit_statuses,
        tables.WP,
        tables.UNITS,
        tables.WP_EDITOR,
    ),
}


def build_table(table: Table, source: TableSource) -> DataFrame:
    """Build a table's DataFrame from its input tables, read from `source`."""
    builder, *inputs = TABLE_BUILDERS[table]
    return builder(*map(source.read, inputs)) if inputs else builder(source.spark)
