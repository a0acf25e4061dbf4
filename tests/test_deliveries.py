"""Incremental loads: every landed poll gets exactly one outcome, regardless of arrival order."""

from collections import defaultdict
from dataclasses import dataclass
from datetime import date
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from curricle.jobs import ingest
from curricle.jobs.arrivals import new_arrivals
from curricle.jobs.ingest import Loads
from curricle.jobs.restatement import restate
from curricle.plans.change_logs import PLAN_DETAILS
from curricle.queries import defaults, runs
from curricle.sources import feeds
from curricle.sources.landing import Landing
from curricle.warehouse import Table, Warehouse, tables
from tests.support import (
    make_arrow_table,
    to_multiset,
    day,
    write_feed_file,
    make_poll,
    run_statement,
    values,
)


@dataclass(frozen=True)
class FailingWarehouse(Warehouse):
    table: Table

    def _write(self, table, rows, folder):
        if table.name == self.table.name:
            raise RuntimeError("power cut")
        super()._write(table, rows, folder)


def listing(plan_id, when=1):
    return make_poll(day(when), plan_id, [{"ap_isu_id": 70 + plan_id}], [])


def detail(plan_id, when, status):
    return make_poll(day(when), plan_id, None, status, 240, [])


def outcomes(warehouse):
    outcomes_df = ingest.get_poll_outcomes(warehouse).where(
        f"source = '{feeds.PLAN_DETAIL.name}'"
    )
    return to_multiset(outcomes_df, "fetch_id", "run", "outcome")


def test_each_poll_gets_one_outcome_across_six_nightly_runs(landing, warehouse):
    expected = {
        detail(1, 1, "A"): (1, "stored"),
        detail(1, 2, "A"): (1, "unchanged"),
        detail(1, 4, "B"): (1, "stored"),
        detail(2, 1, "A"): (4, "stored"),
        detail(3, 1, "A"): (None, "unlisted"),
        detail(None, 1, "A"): (1, "quarantined"),
        detail(1, 5, "C"): (3, "stored"),
        detail(1, 3, "D"): (5, "late"),
    }
    *initial_polls, uncommitted_poll, late_poll = expected
    folder = Path(landing.path(feeds.PLAN_DETAIL))
    loads = Loads(landing, warehouse)
    (folder / "_temporary").mkdir()
    pq.write_table(
        make_arrow_table(feeds.PLAN_DETAIL.schema, [uncommitted_poll]),
        folder / "_temporary" / "slow.parquet",
    )

    def run_nightly_load(detail_polls=None, listed_plan_id=None):
        if detail_polls is not None:
            write_feed_file(landing.folder, feeds.PLAN_DETAIL, detail_polls)
        if listed_plan_id:
            write_feed_file(landing.folder, feeds.PLAN_LIST, [listing(listed_plan_id)])
            loads.plan_disciplines()
        loads.plan_details()

    run_nightly_load(initial_polls, listed_plan_id=1)
    run_nightly_load([])
    (folder / "_temporary" / "slow.parquet").rename(folder / "slow.parquet")
    run_nightly_load()
    run_nightly_load(listed_plan_id=2)
    run_nightly_load([*initial_polls, late_poll])
    run_nightly_load(expected)

    assert outcomes(warehouse) == to_multiset(
        (row[0], *outcome) for row, outcome in expected.items()
    )
    table_by_outcome = {
        "stored": tables.OP_DIR,
        "late": tables.late_rows_table(tables.OP_DIR),
    }
    for outcome, table in (
        table_by_outcome | {"quarantined": tables.quarantine_of(feeds.PLAN_DETAIL)}
    ).items():
        assert to_multiset(warehouse.read(table), "fetch_id") == to_multiset(
            row[:1] for row in expected if expected[row][1] == outcome
        )


@pytest.mark.parametrize(
    "table",
    [tables.OP_DIR, tables.consumed_files_table(tables.OP_DIR)],
    ids=lambda t: t.name,
)
def test_restart_preserves_recorded_outcomes_when_new_files_arrive(
    spark, landing, warehouse, table
):
    polls = [
        detail(1, 1, "A"),
        detail(1, 2, "A"),
        detail(1, 4, "B"),
        detail(1, 3, "B"),
        detail(1, 5, "B"),
    ]
    write_feed_file(landing.folder, feeds.PLAN_DETAIL, polls[:3])
    with pytest.raises(RuntimeError, match="power cut"):
        Loads(landing, FailingWarehouse(spark, warehouse.root, table)).plan_details(
            listed_only=False
        )
    write_feed_file(landing.folder, feeds.PLAN_DETAIL, polls[3:])
    Loads(landing, warehouse).plan_details(listed_only=False)
    expected_outcomes = ["stored", "unchanged", "stored", "late", "unchanged"]
    assert outcomes(warehouse) == to_multiset(
        (row[0], 1, outcome) for row, outcome in zip(polls, expected_outcomes)
    )
    assert values(warehouse.read(tables.OP_DIR), "update_ts") == [day(1), day(4)]


def test_dependent_feeds_catch_up_when_plan_is_listed_late(spark, landing, warehouse):
    write_feed_file(landing.folder, feeds.PLAN_LIST, [listing(1), listing(2, when=5)])
    write_feed_file(
        landing.folder,
        feeds.REGISTRY,
        [make_poll(day(1), n, 200, {"result": [{"id": n}]}) for n in (71, 72, 73)],
    )
    write_feed_file(
        landing.folder,
        feeds.PLAN_YEAR,
        [make_poll(day(1), n, "2023/2024", 70 + n, None, [{}]) for n in (1, 2, 3)],
    )
    for delivery, expected_ids in zip(landing.split(day(5).date()), ([71], [71, 72])):
        loads = Loads(delivery, warehouse)
        loads.plan_descriptions()
        loads.plan_blocks()
        loads.programs_by_year("2023/2024")
        for table, column in {
            tables.UP_DESCRIPTION: "id",
            tables.UP_ISU: "id",
            tables.WP_BY_YEAR: "ap_isu_id",
        }.items():
            assert values(warehouse.read(table), column) == expected_ids


def test_partially_consumed_file_resumes_from_its_watermark(spark, landing, warehouse):
    def read_new_plan_ids(start_day, end_day):
        delivery = Landing(
            spark,
            landing.folder,
            *(
                day_number and day(day_number).date()
                for day_number in (start_day, end_day)
            ),
        )
        with new_arrivals(
            delivery, warehouse, feeds.PLAN_DETAIL, tables.OP_DIR
        ) as rows:
            return None if rows is None else values(rows, "plan_id")

    write_feed_file(
        landing.folder,
        feeds.PLAN_DETAIL,
        [detail(when, when, "A") for when in range(1, 8)],
    )
    assert read_new_plan_ids(2, 3) == [2]
    assert read_new_plan_ids(None, 3) == [1, 2]
    assert read_new_plan_ids(None, 5) == [3, 4]
    write_feed_file(landing.folder, feeds.PLAN_DETAIL, [detail(8, 1, "A")])
    assert read_new_plan_ids(None, None) == [5, 6, 7, 8]
    assert read_new_plan_ids(None, None) is None


def test_rejected_poll_retains_raw_json_without_shuffling_valid_polls(
    landing, shuffled_rows
):
    polls = [
        make_poll(day(1), plan_id or None, None, "A", 240, [{"id": plan_id}])
        for plan_id in range(1000)
    ]
    write_feed_file(landing.folder, feeds.PLAN_DETAIL, polls)
    batch = PLAN_DETAILS.batch(landing, reused=True)
    rejected_rows = []
    assert (
        shuffled_rows(
            lambda: rejected_rows.extend(
                batch.rejected().select(feeds.DIRECTIONS, "reason").collect()
            )
        )
        < 50
    )
    assert to_multiset(rejected_rows) == to_multiset(
        [('[{"id": 0}]', feeds.MISSING_ID)]
    )


def reference_poll_outcomes(folder, cutoffs):
    """Compute each poll's expected run and outcome with a row-by-row reference implementation."""

    def read_polls(statement_name, key_expr, *state_exprs):
        return sorted(
            run_statement(
                folder,
                statement_name,
                f"fetched_at, fetch_id, load_date, {key_expr}, [{', '.join(state_exprs)}]::VARCHAR",
            )
        )

    code_expr = r"TRY_CAST(regexp_extract(discipline_code, '^ *[+-]?\d+ *$') AS BIGINT)"
    normalize_json = "json_normalize({})".format
    polls_by_feed = {
        feeds.PLAN_LIST: read_polls(
            "usable_plan_list_polls",
            "plan_id",
            *map(normalize_json, feeds.PLAN_LIST.json_columns),
        ),
        feeds.UNIT: read_polls("usable_unit_polls", "unit_id"),
        feeds.PLAN_DETAIL: read_polls("plan_states", "plan_id", "to_json(state)"),
        feeds.MARKUP: read_polls(
            "usable_markup_polls",
            code_expr,
            *map(normalize_json, feeds.MARKUP.json_columns),
        ),
    }
    markup_keys = defaultdict(set)
    documents = defaultdict(set)
    for fetch_id, listed_code in run_statement(
        folder, "listed_disciplines", "fetch_id, discipline_code"
    ):
        markup_keys[fetch_id].add((feeds.MARKUP, listed_code))
    for fetch_id, *document in run_statement(
        folder, "unit_documents", "fetch_id, unit_id, document"
    ):
        documents[fetch_id].add(tuple(document))

    outcome_by_poll = {}
    listed_keys = set()
    seen_documents = set()
    latest_by_key = {}
    for feed, valid_polls in polls_by_feed.items():
        keyed_fetch_ids = {row[1] for row in valid_polls if row[3] is not None}
        for row in pq.read_table(Path(folder, f"{feed.name}.parquet")).to_pylist():
            first_run = 1 + sum(row["load_date"] >= cutoff for cutoff in cutoffs)
            is_pending = row["fetch_id"] in keyed_fetch_ids
            outcome_by_poll[feed, row["fetch_id"]] = (
                (None, "unlisted") if is_pending else (first_run, "quarantined")
            )
    for run, cutoff in enumerate([*cutoffs, date.max], start=1):
        for feed, valid_polls in polls_by_feed.items():
            for fetched_at, fetch_id, load_date, key, state in valid_polls:
                is_eligible = (
                    feed in (feeds.PLAN_LIST, feeds.UNIT) or (feed, key) in listed_keys
                )
                if (
                    load_date >= cutoff
                    or outcome_by_poll[feed, fetch_id][0]
                    or not is_eligible
                ):
                    continue
                last_sort_key, last_state = latest_by_key.get((feed, key), ((), None))
                if feed is feeds.UNIT:
                    outcome = (
                        "unchanged"
                        if documents[fetch_id] <= seen_documents
                        else "stored"
                    )
                    seen_documents |= documents[fetch_id]
                elif (fetched_at, fetch_id) < last_sort_key:
                    outcome = "late"
                else:
                    outcome = "unchanged" if state == last_state else "stored"
                if outcome == "stored":
                    latest_by_key[feed, key] = (fetched_at, fetch_id), state
                    listed_keys |= (
                        {(feeds.PLAN_DETAIL, key), *markup_keys[fetch_id]}
                        if feed is feeds.PLAN_LIST
                        else set()
                    )
                outcome_by_poll[feed, fetch_id] = run, outcome
    return [
        (feed.name, fetch_id, *result)
        for (feed, fetch_id), result in outcome_by_poll.items()
    ]


def test_successive_deliveries_match_reference_implementation(spark, folders):
    expected = reference_poll_outcomes(folders["odd"], defaults.DELIVERY_CUTOFFS)
    assert {row[-1] for row in expected} == {
        "stored",
        "unchanged",
        "late",
        "quarantined",
        "unlisted",
    }
    outcomes_df = runs.ingest_successive_deliveries(spark, folders["odd"])
    assert outcomes_df.dtypes == [
        ("source", "string"),
        ("fetch_id", "bigint"),
        ("run", "int"),
        ("outcome", "string"),
    ]
    assert to_multiset(outcomes_df) == to_multiset(expected)
