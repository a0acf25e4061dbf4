"""Order-dependent operators that never process a key's entire history in one task.

A window partitioned only by key would sort every record of a frequently polled plan on one core. Instead, a
distributed sort first splits the rows into small consecutive blocks, regardless of key or time skew. One window
runs within each (key, block) group. A second window links those groups using only their first and last rows.

A retried task reads the same range of rows and sorts them the same way, so block assignment is deterministic.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_or,
    col,
    count,
    explode,
    expr,
    isnull,
    lead,
    struct,
    when,
)

from curricle.functions.scalars import moment
from curricle.operators.ranking import newest
from curricle.session import get_shuffle_partitions

SMALLEST_BLOCK = 1024

_CUMULATIVE_FRAME = "ROWS UNBOUNDED PRECEDING"


@dataclass(frozen=True)
class Timeline:
    """An ordering spec: rows are grouped by `keys` and sorted by the timestamp `time`, then the tiebreakers `ties`.

    Rows equal in all these columns must be exact duplicates. Deduplicate first, since a sort cannot split them up.
    """

    keys: tuple[str, ...]
    time: str
    ties: tuple[str, ...] = ()

    @property
    def order(self) -> tuple[str, ...]:
        return (self.time, *self.ties)


def with_previous(rows: DataFrame, timeline: Timeline, *columns: str) -> DataFrame:
    """Add a `previous` struct holding `columns` from the preceding row, or null for a key's first row."""
    blocks, within_block, across_blocks = _split_into_blocks(rows, timeline)
    lag_sql = f"lag({_struct_sql(columns)})"
    blocks = blocks.selectExpr("*", f"{lag_sql} OVER ({within_block}) AS _before")
    return blocks.selectExpr(
        *rows.columns,
        f"coalesce(_before, {lag_sql} OVER ({across_blocks})) AS previous",
    )


def filter_changed_rows(
    rows: DataFrame, timeline: Timeline, *tracked_columns: str
) -> DataFrame:
    """Drop consecutive duplicates of `tracked_columns` per key, keeping the first: A, A, B, A becomes A, B, A."""
    blocks, within_block, across_blocks = _split_into_blocks(rows, timeline)
    state = _struct_sql(tracked_columns)
    return (
        blocks.selectExpr("*", f"lag({state}) OVER ({within_block}) AS _before")
        # Drop unchanged rows before the second shuffle, but keep each block's last row to compare with the next block.
        .where(f"_closes OR NOT {state} <=> _before")
        .selectExpr(
            *rows.columns,
            f"coalesce(_before, lag({state}) OVER ({across_blocks})) AS _previous",
        )
        .where(f"NOT {state} <=> _previous")
        .drop("_previous")
    )


def validity_intervals(
    rows: DataFrame, timeline: Timeline, *tracked_columns: str
) -> DataFrame:
    """Build SCD Type 2 intervals, with one row per consecutive run of equal values in `tracked_columns`.

    Returns the keys and tracked columns plus `version` (1-based), `valid_from`, the exclusive `valid_to` (null for
    the current version), `is_current` and the number of `observations` in the run.
    """
    rows, within_block, across_blocks = _split_into_blocks(rows, timeline)
    state = _struct_sql(tracked_columns)
    time = timeline.time
    rows = rows.selectExpr(
        "*",
        f"NOT _opens AND NOT {state} <=> lag({state}) OVER ({within_block}) AS _changed_inside",
        f"lead({time}) OVER ({within_block}) AS _next_inside",
    ).selectExpr(
        "*",
        f"count_if(_changed_inside) OVER ({within_block} {_CUMULATIVE_FRAME}) AS _changes",
    )

    # Each block adds its internal changes, plus one if its first row differs from the previous block's last row.
    rows = rows.selectExpr(
        "*",
        f"int(_opens AND NOT {state} <=> lag({state}) OVER ({across_blocks})) AS _at_opening",
        "if(_closes, _changes, 0) AS _at_closing",
        f"coalesce(_next_inside, lead({time}) OVER ({across_blocks})) AS _next",
    ).selectExpr(
        "*",
        f"sum(_at_opening + _at_closing) OVER ({across_blocks} {_CUMULATIVE_FRAME}) - _at_closing AS _opening_version",
    )
    rows = rows.selectExpr(
        "*",
        f"first(_opening_version) OVER ({within_block} {_CUMULATIVE_FRAME}) + _changes AS version",
    )

    is_current = bool_or(isnull("_next"))
    return rows.groupBy(*timeline.keys, "version", *tracked_columns).agg(
        F.min(timeline.time).alias("valid_from"),
        when(~is_current, F.max("_next")).alias("valid_to"),
        is_current.alias("is_current"),
        count("*").alias("observations"),
    )


def as_of_join(
    events: DataFrame, event_time: str, states: DataFrame, timeline: Timeline
) -> DataFrame:
    """Add an `in_force` struct holding the key's latest `states` row at or before each event, or null if none."""
    keys = timeline.keys
    merged = states.select(
        *keys,
        col(timeline.time).alias("_time"),
        struct(*timeline.order).alias("_order"),
        struct(*states.columns).alias("in_force"),
    ).unionByName(
        events.select(
            *keys,
            col(event_time).alias("_time"),
            struct(*events.columns).alias("_event"),
        ),
        allowMissingColumns=True,
    )
    # State rows have a null `_event` and nulls sort first, so they precede events with the same timestamp.
    merged, within_block, across_blocks = _split_into_blocks(
        merged, Timeline(keys, "_time", ("_event", "_order"))
    )
    # Forward-fill each state within its block, then across block boundaries, then within the later blocks.
    for window in (within_block, across_blocks, within_block):
        merged = merged.withColumn(
            "in_force",
            expr(f"last(in_force) IGNORE NULLS OVER ({window} {_CUMULATIVE_FRAME})"),
        )
    return merged.where("_event IS NOT NULL").select("_event.*", "in_force")


def snapshots_as_of(
    rows: DataFrame, timeline: Timeline, timestamps: Sequence[datetime]
) -> DataFrame:
    """Return the latest row per key at or before each timestamp, with that timestamp in `as_of`.

    Rows are reduced to one per key and interval between timestamps before being exploded into snapshots.
    """
    cutoffs = sorted(set(timestamps))
    cutoff_array = array(*map(moment, cutoffs)).cast("array<timestamp_ntz>")
    interval_index = col("_gap")
    indexed = rows.withColumn(
        "_gap", array_size(F.filter(cutoff_array, lambda ts: ts < col(timeline.time)))
    )
    latest_per_interval = newest(
        indexed.where(interval_index < len(cutoffs)),
        [*timeline.keys, "_gap"],
        timeline.order,
    )
    next_index = lead(interval_index, default=len(cutoffs)).over(
        Window.partitionBy(*timeline.keys).orderBy(interval_index)
    )
    return (
        latest_per_interval.withColumn("_moments", next_index - interval_index)
        .withColumn(
            "as_of", explode(F.slice(cutoff_array, interval_index + 1, "_moments"))
        )
        .drop("_gap", "_moments")
    )


def _split_into_blocks(
    rows: DataFrame, timeline: Timeline
) -> tuple[DataFrame, str, str]:
    """Return the rows with block boundary flags, plus the within-block and across-block SQL window specs.

    `_opens` and `_closes` flag a key's first and last row in each block. In the across-block window, these
    boundary rows share one partition per key, while all other rows remain partitioned by block.
    """
    # Block size scales with the partition count, and so with the data, which limits a hot key's boundary rows.
    block_size = max(SMALLEST_BLOCK, get_shuffle_partitions(rows.sparkSession))
    keys = ", ".join(timeline.keys)
    within_block, across_blocks = (
        f"PARTITION BY {keys}, {block} ORDER BY _place"
        for block in ("_block", "_inner_block")
    )
    flagged = (
        rows.orderBy(*timeline.keys, *timeline.order)
        .selectExpr("*", "monotonically_increasing_id() AS _place")
        .selectExpr("*", f"_place div {block_size} AS _block")
        .selectExpr(
            "*",
            f"lag(_place) OVER ({within_block}) IS NULL AS _opens",
            f"lead(_place) OVER ({within_block}) IS NULL AS _closes",
        )
    )
    return (
        flagged.selectExpr("*", "if(_opens OR _closes, NULL, _block) AS _inner_block"),
        within_block,
        across_blocks,
    )


def _struct_sql(columns: Sequence[str]) -> str:
    return f"struct({', '.join(columns)})"
