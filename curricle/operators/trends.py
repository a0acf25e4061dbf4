"""Count entities by their state at the end of each day or week."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    date_sub,
    explode,
    isnull,
    lag,
    lead,
    lit,
    pmod,
    sequence,
    struct,
    to_date,
    unix_date,
)

from curricle.operators.joins import skew_aware_join
from curricle.operators.ranking import newest
from curricle.operators.timelines import Timeline
from curricle.session import materialize


@dataclass(frozen=True)
class Period:
    """A Monday-aligned calendar period, defined by its output column name and length in days."""

    column: str
    days: int

    def start(self, time_column: str) -> Column:
        """Truncate `time_column` to the first day of its period."""
        day = to_date(time_column)
        days_since_reference_monday = unix_date(day) + 3
        return date_sub(day, pmod(days_since_reference_monday, lit(self.days)))


DAY = Period("day", 1)
WEEK = Period("week_start", 7)


def running_counts(
    history: DataFrame,
    timeline: Timeline,
    period: Period,
    groups: DataFrame | None = None,
    by: Sequence[str] = (),
    **measures: Column,
) -> DataFrame:
    """Sum each named measure over the entities' latest rows as of each period end. Booleans count as 0 or 1.

    An entity (a timeline key) is counted from its first row through the last period of the entire history,
    including periods with no activity. Totals are grouped by the keys listed in `by` and any non-key columns of
    `groups`. An entity may belong to several groups; entities with no group fall into the null group.

    To avoid a cross join between entities and periods, each entity contributes its period-over-period deltas. These
    are summed per group, and each running total is forward-filled until the next one.
    """
    period_column, keys = period.column, timeline.keys
    measure_columns = (
        coalesce(measure.cast("int"), lit(0)).alias(name)
        for name, measure in measures.items()
    )
    measured = history.select(
        *keys,
        *timeline.order,
        period.start(timeline.time).alias(period_column),
        *measure_columns,
    )
    # Keep one row per entity and period, so the window partition size is bounded by the number of periods.
    latest_per_period = newest(measured, [*keys, period_column], timeline.order)
    entity_window = Window.partitionBy(*keys).orderBy(period_column)
    deltas = latest_per_period.withColumns(
        {
            name: col(name) - lag(name, default=0).over(entity_window)
            for name in measures
        }
    )
    if groups is not None:
        by = [*by, *(column for column in groups.columns if column not in keys)]
        deltas = skew_aware_join(deltas, groups, keys)
    net_deltas = materialize(
        deltas.groupBy(period_column, *by).agg(
            *(F.sum(name).alias(name) for name in measures)
        )
    )
    return _carry_forward(net_deltas, period, by, list(measures))


def _carry_forward(
    net_deltas: DataFrame, period: Period, by: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute and forward-fill running totals per group. Each window partition has at most one row per period."""
    period_column = period.column
    last_period = lit(net_deltas.agg(F.max(unix_date(period_column))).first()[0]).cast(
        "int"
    )
    group_window = Window.partitionBy(struct(*by, isnull(period_column))).orderBy(
        period_column
    )
    running_totals = {name: F.sum(name).over(group_window) for name in measures}
    fill_until = coalesce(
        lead(unix_date(period_column)).over(group_window) - period.days, last_period
    )
    with_totals = net_deltas.withColumns({**running_totals, "_until": fill_until})
    filled = with_totals.withColumn(
        period_column,
        explode(sequence(unix_date(period_column), "_until", lit(period.days))),
    )
    return filled.select(
        date_from_unix_date(period_column).alias(period_column), *by, *measures
    )
