"""Change detection and upserts of incoming rows against existing tables."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, isnull, lag, struct, when

from curricle.functions.scalars import is_true
from curricle.operators.joins import skew_aware_join, never_broadcast
from curricle.operators.ranking import newest
from curricle.operators.timelines import Timeline, with_previous

STORED = "stored"
UNCHANGED = "unchanged"
LATE = "late"
INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"


def classify_changes(
    batch: DataFrame, history: DataFrame, timeline: Timeline, *tracked_columns: str
) -> DataFrame:
    """Add an `outcome` column that classifies each batch row against a change-only history.

    A row is `STORED` if it differs from its key's previous version, whether in the history or in the batch.
    It is `LATE` if it precedes the key's latest version in the history. The history omits unchanged rows,
    so late-arriving data can only be incorporated by rebuilding from the source rows.
    """
    state = struct(*tracked_columns)
    order = struct(*timeline.order)
    latest = newest(history, timeline.keys, timeline.order).select(
        *timeline.keys, state.alias("_latest_state"), order.alias("_latest_order")
    )
    rows = skew_aware_join(batch, latest, timeline.keys).withColumn(
        "_late", is_true(order < col("_latest_order"))
    )
    rows = with_previous(
        rows, replace(timeline, keys=(*timeline.keys, "_late")), *tracked_columns
    )
    is_unchanged = state.eqNullSafe(coalesce("previous", "_latest_state"))
    outcome = when(col("_late"), LATE).when(is_unchanged, UNCHANGED).otherwise(STORED)
    return rows.select(*batch.columns, outcome.alias("outcome"))


def promote(
    candidates: DataFrame,
    history: DataFrame,
    timeline: Timeline,
    *tracked_columns: str,
    only_newer: bool
) -> DataFrame:
    """Return the candidates to append to a history table ordered by `id`.

    A candidate qualifies if it differs from the last row appended for its key; key matching is null-safe.
    With `only_newer`, candidates no newer than that row are skipped, which makes it safe to replay old
    runs. There must be at most one candidate per key and run, so that the window partition size is
    bounded by the number of runs.
    """
    state = struct(*tracked_columns)
    order = struct(*timeline.order)
    key = struct(*timeline.keys)
    last_appended = newest(history, timeline.keys, ["id"]).select(
        key.alias("_key"), state.alias("_last_state"), order.alias("_last_order")
    )
    rows = candidates.join(never_broadcast(last_appended), key == col("_key"), "left")
    if only_newer:
        rows = rows.where(~is_true(order <= col("_last_order")))
    previous_state = lag(state).over(
        Window.partitionBy(*timeline.keys).orderBy(*timeline.order)
    )
    rows = rows.withColumn("_before", coalesce(previous_state, "_last_state"))
    return rows.where(~state.eqNullSafe(col("_before"))).select(*candidates.columns)


def filter_newer_than_stored(
    rows: DataFrame, stored: DataFrame, timeline: Timeline
) -> DataFrame:
    """Return rows that have a new key or are newer than the stored row. Both inputs must have one row per key."""
    order = struct(*timeline.order)
    joined = rows.join(
        stored.select(*timeline.keys, order.alias("_stored")),
        list(timeline.keys),
        "left",
    )
    return joined.where(~is_true(order <= col("_stored"))).drop("_stored")


def merge(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert `source` into `target`, both unique on `keys`, and add the `action` taken for each key.

    A source row replaces the entire target row, so its nulls also overwrite existing values.
    """
    values = struct(*(column for column in target.columns if column not in keys))
    joined = target.select(*keys, values.alias("_old")).join(
        source.select(*keys, values.alias("_new")), list(keys), "full"
    )
    action = (
        when(isnull("_old"), INSERTED)
        .when(isnull("_new"), KEPT)
        .when(col("_old") == col("_new"), UNCHANGED)
        .otherwise(UPDATED)
    )
    merged = joined.withColumns({"_values": coalesce("_new", "_old"), "action": action})
    return merged.select(*keys, "_values.*", "action")
