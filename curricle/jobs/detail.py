"""Load the detail layer from staging: rebuild dimensions and append to history tables."""

import logging
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from curricle.functions.scalars import moment
from curricle.operators.constraints import find_length_violations
from curricle.operators.history import INSERTED, UPDATED, merge
from curricle.plans import histories
from curricle.plans.lineage import TableSource, build_table
from curricle.session import in_parallel, materialize
from curricle.warehouse import Table, Warehouse, tables

logger = logging.getLogger(__name__)

DIMENSIONS = (tables.STATES, tables.LEVELS, tables.DIRS, tables.UNITS, tables.EDITORS)
HISTORIES = (tables.MY_UP, tables.DISC)


def run_detail(
    warehouse: Warehouse,
    staged_before: datetime | None = None,
    replay_days: bool = False,
) -> None:
    """Run the nightly load: rebuild the five dimensions, then extend the plan and discipline histories.

    If `staged_before` is set, staging is read as of that time.
    """
    warehouse.declare(*DIMENSIONS, *HISTORIES)
    staging = _StagingSnapshot(warehouse, staged_before) if staged_before else warehouse
    rebuild_tables(warehouse, staging, *DIMENSIONS)
    in_parallel(
        warehouse.spark,
        partial(extend_plan_history, warehouse, staging, replay_days),
        partial(extend_discipline_history, warehouse, staging, replay_days),
    )


def run_mart_inputs(warehouse: Warehouse) -> None:
    """Rebuild the dimension and bridge tables used by the marts and reports."""
    plan_lookups = (tables.LEVELS, tables.UNITS, tables.FIELDS_OF_STUDY)
    rebuild_tables(
        warehouse,
        warehouse,
        *plan_lookups,
        tables.WP,
        tables.WP_MARKUP,
        tables.WP_UP,
        tables.WP_EDITOR,
    )
    rebuild_tables(warehouse, warehouse, tables.UP)


def rebuild_tables(warehouse: Warehouse, source: TableSource, *targets: Table) -> None:
    """Fully refresh the target tables in parallel from their current inputs in `source`."""

    def rebuild_table(table: Table) -> None:
        validate_and_replace(warehouse, table, build_table(table, source))

    in_parallel(warehouse.spark, *(partial(rebuild_table, table) for table in targets))


def validate_and_replace(warehouse: Warehouse, table: Table, rows: DataFrame) -> None:
    """Overwrite a table. The warehouse rejects the write if it violates a unique key.

    Values exceeding the table's length limits are stored untruncated and recorded in a separate violations
    table, and their count is logged as a warning.
    """
    warehouse.replace(table, rows)
    if table.max_lengths:
        report_table = tables.length_violations_table(table)
        warehouse.replace(
            report_table,
            find_length_violations(
                warehouse.read(table), table.key[0], table.max_lengths
            ),
        )
        if violation_count := warehouse.read(report_table).count():
            logger.warning(
                "%s has %d values over its length limits; see %s",
                table.name,
                violation_count,
                report_table.name,
            )


def extend_plan_history(
    warehouse: Warehouse, staging: TableSource, replay_days: bool
) -> None:
    """Append the plans whose status or credit total changed to dds.my_up."""
    changes_df = histories.new_plan_rows(
        staging.read(tables.OP_DIR), warehouse.read(tables.MY_UP), replay_days
    )
    warehouse.append(tables.MY_UP, changes_df)


def extend_discipline_history(
    warehouse: Warehouse, staging: TableSource, replay_days: bool
) -> None:
    """Append the disciplines whose status or description changed to dds.disc."""
    changes_df = histories.new_discipline_rows(
        staging.read(tables.DIR_DISC), warehouse.read(tables.DISC), replay_days
    )
    warehouse.append(tables.DISC, changes_df)


def merge_editors(warehouse: Warehouse, editors: DataFrame) -> DataFrame:
    """Upsert a batch into dds.editors without a full rebuild, and return each editor's `id` and `action`.

    Only new and changed editors are written.
    """
    table = tables.EDITORS
    merged_df = materialize(merge(warehouse.read(table), editors, table.key))
    warehouse.upsert(table, merged_df.where(col("action").isin(INSERTED, UPDATED)))
    return merged_df.select(*table.key, "action")


@dataclass(frozen=True)
class _StagingSnapshot:
    warehouse: Warehouse
    end: datetime

    @property
    def spark(self) -> SparkSession:
        return self.warehouse.spark

    def read(self, table: Table) -> DataFrame:
        return self.warehouse.read(table).where(col("update_ts") < moment(self.end))
