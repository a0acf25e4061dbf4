"""Propagate late-arriving polls through all layers and report which published daily metrics change."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from curricle.functions.scalars import digest
from curricle.jobs.backfill import backfill_plans
from curricle.operators.joins import KeySet
from curricle.plans import histories, kpis
from curricle.session import in_parallel, materialize, materialize_as_parquet
from curricle.sources.landing import Landing
from curricle.warehouse import Table, Warehouse, tables

ADDED = "added"
REMOVED = "removed"
RESTATED = "restated"
SAME = "same"


def restate(landing: Landing, warehouse: Warehouse, intake_year: int) -> DataFrame:
    """Update staging, both typed histories and cdm.daily_figures to match a full rebuild from all landed rows.

    Returns the old and new stored values of every daily metric. Changed metrics are also written to
    cdm.restatements. The metrics table is overwritten last and atomically, and the job is idempotent.
    """
    backfill_plans(landing, warehouse)
    in_parallel(
        warehouse.spark,
        partial(
            _repair_history,
            warehouse,
            tables.OP_DIR,
            tables.MY_UP,
            histories.new_plan_rows,
        ),
        partial(
            _repair_history,
            warehouse,
            tables.DIR_DISC,
            tables.DISC,
            histories.new_discipline_rows,
        ),
    )
    published_df = warehouse.read(tables.DAILY_FIGURES)
    history_dfs = warehouse.read(tables.MY_UP), warehouse.read(tables.DISC)
    recomputed_df = materialize(kpis.daily_figures(*history_dfs, intake_year))
    changed_df = compare_daily_metrics(published_df, recomputed_df).where(
        col("change") != SAME
    )
    if not changed_df.isEmpty():
        warehouse.replace(tables.DASHBOARD, kpis.dashboard(*history_dfs, intake_year))
        warehouse.replace(tables.RESTATEMENTS, changed_df)
        warehouse.replace(tables.DAILY_FIGURES, recomputed_df)
    return compare_daily_metrics(published_df, warehouse.read(tables.DAILY_FIGURES))


def compare_daily_metrics(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Full outer join two versions of the daily metrics and label each row with its `change` type."""
    join_keys = list(tables.DAILY_FIGURES.key)
    joined_df = old_df.toDF(*join_keys, "old_hits", "old_total").join(
        new_df.toDF(*join_keys, "new_hits", "new_total"), join_keys, "full"
    )
    is_unchanged = (col("old_hits") == col("new_hits")) & (
        col("old_total") == col("new_total")
    )
    change_type = (
        when(isnull("old_total"), ADDED)
        .when(isnull("new_total"), REMOVED)
        .when(is_unchanged, SAME)
    )
    return joined_df.withColumn("change", change_type.otherwise(RESTATED))


def _repair_history(
    warehouse: Warehouse,
    staging_table: Table,
    history: Table,
    promote: Callable[..., DataFrame],
) -> None:
    """Rebuild the history from all of staging and replace the rows of any plans or disciplines that differ.

    All rows of a changed key get new ids, since promotion treats a key's highest id as its latest row. Rows of
    unchanged keys keep their ids.
    """
    stored_df = warehouse.read(history)
    rebuilt_df = materialize_as_parquet(
        promote(
            warehouse.read(staging_table),
            history.empty(warehouse.spark),
            replay_days=True,
        ),
        "history",
    )
    stored_hashes, rebuilt_hashes = (
        df.select("constr_id", digest(*rebuilt_df.columns).alias("row"))
        for df in (stored_df, rebuilt_df)
    )
    unmatched_df = (
        stored_hashes.union(rebuilt_hashes)
        .groupBy("constr_id", "row")
        .count()
        .where(col("count") != 2)
    )
    changed_keys = KeySet(unmatched_df.select("constr_id").distinct())
    if changed_keys.count:
        replacement_df = warehouse.numbered(history, changed_keys.cut(rebuilt_df))
        warehouse.replace(
            history, changed_keys.rest(stored_df).unionByName(replacement_df)
        )
