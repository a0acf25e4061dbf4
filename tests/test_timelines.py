"""Compare the block-partitioned timeline operators with reference Python loops over each key's sorted rows."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import groupby, pairwise

import pytest
from pyspark.sql.functions import col, lit

from curricle.operators import timelines
from curricle.operators.timelines import (
    Timeline,
    as_of_join,
    filter_changed_rows,
    snapshots_as_of,
    validity_intervals,
    with_previous,
)
from curricle.operators.trends import DAY, WEEK, running_counts
from tests.support import to_multiset, make_df

SCHEMA = "key int, time timestamp_ntz, id int, value string"
TIMELINE = Timeline(("key",), "time", ("id",))
# Daylight saving time starts on this date in the test session's time zone, skipping an hour.
START = datetime(2023, 3, 12)


def generate_random_rows(seed: int) -> list[tuple]:
    """Generate rows with a hot key, sparse keys, a null key, tied timestamps and null values."""
    rng = random.Random(seed)
    minute_offsets = [*range(0, 300, 7), *range(0, 30_000, 1_500)]
    rows = []
    for row_id, value in enumerate(rng.choices(["A", "A", "A", "B", None], k=400)):
        key = rng.choice([0, 0, 0, 0, None, rng.randrange(9)])
        rows.append(
            (key, START + timedelta(minutes=rng.choice(minute_offsets)), row_id, value)
        )
    return rows


def group_histories_by_key(rows: list[tuple]) -> list[list[tuple]]:
    sorted_rows = sorted(rows, key=lambda row: row[1:3])
    return [
        [row for row in sorted_rows if row[0] == key]
        for key in {row[0] for row in rows}
    ]


def in_force(history: list[tuple], as_of: datetime) -> tuple | None:
    return next((row for row in reversed(history) if row[1] <= as_of), None)


@pytest.fixture(autouse=True)
def tiny_blocks(with_settings, monkeypatch):
    """Split the small test dataset into many blocks and partitions to simulate a large table."""
    monkeypatch.setattr(timelines, "SMALLEST_BLOCK", 1)
    with with_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture(params=[1, 2])
def rows(request):
    return generate_random_rows(request.param)


def test_with_previous(spark, rows):
    adjacent_pairs = [
        pair
        for history in group_histories_by_key(rows)
        for pair in pairwise([None, *history])
    ]
    expected = [
        (row[2], previous_row and previous_row[2])
        for previous_row, row in adjacent_pairs
    ]
    assert to_multiset(
        with_previous(make_df(spark, SCHEMA, rows), TIMELINE, "id"), "id", "previous.id"
    ) == to_multiset(expected)


def test_filter_changed_rows(spark, rows):
    expected = [
        next(run)
        for history in group_histories_by_key(rows)
        for _, run in groupby(history, key=lambda row: row[3])
    ]
    assert to_multiset(
        filter_changed_rows(make_df(spark, SCHEMA, rows), TIMELINE, "value")
    ) == to_multiset(expected)


def test_validity_intervals(spark, rows):
    expected = []
    for history in group_histories_by_key(rows):
        runs = [list(run) for _, run in groupby(history, key=lambda row: row[3])]
        for version, (run, next_run) in enumerate(pairwise([*runs, None]), start=1):
            key, valid_from, _, value = run[0]
            expected.append(
                (
                    key,
                    version,
                    value,
                    valid_from,
                    next_run and next_run[0][1],
                    not next_run,
                    len(run),
                )
            )
    assert to_multiset(
        validity_intervals(make_df(spark, SCHEMA, rows), TIMELINE, "value")
    ) == to_multiset(expected)


def test_as_of_join(spark, rows):
    states, events = rows[:60], rows[60:]
    history_by_key = {
        history[0][0]: history for history in group_histories_by_key(states)
    }
    expected = [
        (
            event[2],
            (in_force(history_by_key.get(event[0], []), event[1]) or [None] * 3)[2],
        )
        for event in events
    ]
    joined_df = as_of_join(
        make_df(spark, SCHEMA, events), "time", make_df(spark, SCHEMA, states), TIMELINE
    )
    assert to_multiset(joined_df, "id", "in_force.id") == to_multiset(expected)


def test_as_of_join_matches_simultaneous_events_to_state_in_earlier_block(spark):
    states_df = make_df(spark, SCHEMA, [(key, START, 0, "A") for key in range(20)])
    events_df = make_df(
        spark,
        SCHEMA,
        [(key, START + timedelta(hours=5), 1, None) for key in range(20)] * 30,
    )
    assert to_multiset(
        as_of_join(events_df, "time", states_df, TIMELINE), "in_force.value"
    ) == {("A",): 600}


def test_snapshots_as_of(spark, rows):
    snapshot_times = [
        START + timedelta(minutes=offset)
        for offset in (9_000, -1, 0, 140, 141, 142, 20_000)
    ]
    expected = [
        (as_of, row[2])
        for as_of in snapshot_times
        for history in group_histories_by_key(rows)
        if (row := in_force(history, as_of))
    ]
    assert to_multiset(
        snapshots_as_of(make_df(spark, SCHEMA, rows), TIMELINE, snapshot_times),
        "as_of",
        "id",
    ) == to_multiset(expected)
    assert snapshots_as_of(make_df(spark, SCHEMA, rows), TIMELINE, []).isEmpty()


@pytest.mark.parametrize(
    ("period", "first"), [(DAY, START), (WEEK, datetime(2023, 3, 6))]
)
def test_running_counts(spark, rows, period, first):
    period_length = timedelta(days=period.days)
    expected = []
    for period_index in range(
        (max(row[1] for row in rows) - first) // period_length + 1
    ):
        period_end = first + period_length * (period_index + 1) - timedelta.resolution
        state_counts = Counter(
            row[3]
            for history in group_histories_by_key(rows)
            if (row := in_force(history, period_end))
        )
        expected.append(
            (
                (first + period_length * period_index).date(),
                state_counts.total(),
                state_counts["A"],
            )
        )
    counts_df = running_counts(
        make_df(spark, SCHEMA, rows),
        TIMELINE,
        period,
        total=lit(True),
        a=col("value") == "A",
    )
    assert to_multiset(counts_df) == to_multiset(expected)
