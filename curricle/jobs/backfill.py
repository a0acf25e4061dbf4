"""Backfill staging history tables from the landing zone after polls arrive out of order."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from curricle.jobs.ingest import Loads
from curricle.operators.joins import KeySet, semi_join
from curricle.plans import work_lists
from curricle.plans.change_logs import (
    ANNOTATIONS,
    PLAN_CONTENTS,
    PLAN_DETAILS,
    ChangeLog,
)
from curricle.session import in_parallel, materialize
from curricle.sources.landing import Landing
from curricle.warehouse import Warehouse

INSERT, DELETE = "insert", "delete"


def backfill_nightly(landing: Landing, warehouse: Warehouse) -> DataFrame:
    """Backfill the nightly ingestion's three history tables and return change counts by table and action."""
    changes_by_log = backfill_plans(landing, warehouse)
    Loads(landing.so_far(), warehouse).annotations()
    discipline_codes = work_lists.listed_codes(warehouse.read(PLAN_CONTENTS.table))
    changes_by_log[ANNOTATIONS] = backfill(
        landing, warehouse, ANNOTATIONS, discipline_codes
    )
    action_dfs = (
        df.select(lit(log.table.name).alias("table_name"), "action")
        for log, df in changes_by_log.items()
    )
    return reduce(DataFrame.union, action_dfs).groupBy("table_name", "action").count()


def backfill_plans(
    landing: Landing, warehouse: Warehouse
) -> dict[ChangeLog, DataFrame]:
    """Backfill the plan listing and plan details, and return the changes applied to each.

    Landed data is ingested first, so no later run finds a poll that is in the history but has no recorded outcome.
    """
    loader = Loads(landing.so_far(), warehouse)
    loader.plan_disciplines()
    # A backfill does not change the set of listed plans, so the details can be backfilled in parallel.
    plans = work_lists.listed_plans(warehouse.read(PLAN_CONTENTS.table))

    def backfill_details() -> DataFrame:
        loader.plan_details()
        return backfill(landing, warehouse, PLAN_DETAILS, plans)

    change_dfs = in_parallel(
        landing.spark,
        partial(backfill, landing, warehouse, PLAN_CONTENTS),
        backfill_details,
    )
    return dict(zip((PLAN_CONTENTS, PLAN_DETAILS), change_dfs, strict=True))


def backfill(
    landing: Landing,
    warehouse: Warehouse,
    log: ChangeLog,
    keys_df: DataFrame | None = None,
) -> DataFrame:
    """Reconcile a history table as if all polls had arrived on time, and return each changed version's `action`.

    All keys are compared, not just those with late rows: a poll that was ingested normally can still precede
    one that an earlier run dropped as a duplicate. Only keys that differ are rewritten, in a single upsert, and
    retained versions keep their ids. Keys with no landed polls are left unchanged.
    """
    table, key_cols = log.table, log.table.key
    batch = log.batch(landing.so_far(), reused=True)
    existing_df = warehouse.read(table)
    expected_df = materialize(
        batch.versions(None if keys_df is None else KeySet(keys_df).hinted)
    )

    version_cols = ["fetch_id", *key_cols, "update_ts"]
    missing_df = expected_df.join(existing_df, "fetch_id", "left_anti")
    obsolete_df = semi_join(
        existing_df.join(expected_df, "fetch_id", "left_anti"),
        expected_df.select(*key_cols),
    )
    changes_df = materialize(
        missing_df.select(*version_cols, lit(INSERT).alias("action")).union(
            obsolete_df.select(*version_cols, lit(DELETE))
        )
    )
    if not changes_df.isEmpty():
        affected_df = warehouse.read(
            table, only=KeySet(changes_df.select(*key_cols).distinct())
        )
        retained_df = KeySet(
            changes_df.where(col("action") == DELETE).select("fetch_id")
        ).rest(affected_df)
        inserts_df = batch.with_texts(warehouse.numbered(table, missing_df), few=True)
        warehouse.upsert(
            table, retained_df.unionByName(inserts_df.select(*retained_df.columns))
        )
    return changes_df
