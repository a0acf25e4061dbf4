"""Tests for staging loads across multiple deliveries, reruns and restarts."""

from datetime import date

import pytest

from curricle.jobs import ingest
from curricle.jobs.backfill import backfill, backfill_nightly
from curricle.jobs.drill import ingest_with_injected_failure
from curricle.jobs.ingest import NIGHTLY_FEEDS, Loads
from curricle.plans.change_logs import PLAN_DETAILS
from curricle.sources import feeds
from curricle.sources.landing import Landing
from curricle.warehouse import tables
from tests.support import (
    to_multiset,
    day,
    write_feed_file,
    make_poll,
    run_statement,
    values,
)

STATEMENT_BY_TABLE = {
    tables.DIR_DISC: "load_plan_disciplines",
    tables.OP_DIR: "load_plan_details",
    tables.DISC_ANNOT: "load_annotations",
}


@pytest.fixture
def loads(landing, warehouse):
    plan_list_poll = make_poll(
        day(1),
        1,
        [{"ap_isu_id": 71}, {"ap_isu_id": 72}],
        [{"id": 5, "discipline_code": "50"}],
    )
    write_feed_file(landing.folder, feeds.PLAN_LIST, [plan_list_poll])
    return Loads(landing, warehouse)


def detail(fetch_day, status, isu_id=71, loaded=None):
    return make_poll(
        day(fetch_day), 1, isu_id, status, 240, [], loaded=loaded and day(loaded)
    )


def make_registry_response(fetch_day, registry_id, program_name):
    return make_poll(
        day(fetch_day),
        registry_id,
        200,
        {"result": [{"id": registry_id, "edu_program_name": program_name}]},
    )


def read_statuses(warehouse, table=tables.OP_DIR):
    return values(warehouse.read(table), "status", "update_ts")


def test_stores_only_state_changes_including_reverts(loads):
    polls = [
        detail(1, None),
        detail(2, None),
        detail(3, "A"),
        detail(4, "A", isu_id=99),
        detail(5, None),
    ]
    write_feed_file(loads.landing.folder, feeds.PLAN_DETAIL, polls)
    loads.plan_details()
    assert read_statuses(loads.warehouse) == [None, "A", None]


def test_late_polls_are_deferred_until_backfill(loads):
    landing = loads.landing
    warehouse = loads.warehouse
    polls = [
        detail(1, "A"),
        detail(3, "A"),
        detail(4, "C"),
        detail(2, "B", loaded=9),
        detail(9, "C"),
        detail(10, "D"),
    ]
    write_feed_file(landing.folder, feeds.PLAN_DETAIL, polls)
    for delivery in landing.split(day(9).date()):
        Loads(delivery, warehouse).plan_details()
    assert read_statuses(warehouse) == ["A", "C", "D"]
    assert read_statuses(warehouse, tables.late_rows_table(tables.OP_DIR)) == ["B"]

    before_backfill = to_multiset(warehouse.read(tables.OP_DIR))
    assert to_multiset(
        backfill(landing, warehouse, PLAN_DETAILS), "update_ts", "action"
    ) == to_multiset([(day(2), "insert"), (day(3), "insert")])
    assert read_statuses(warehouse) == ["A", "B", "A", "C", "D"]
    assert before_backfill < to_multiset(warehouse.read(tables.OP_DIR))
    assert len(set(values(warehouse.read(tables.OP_DIR), "id"))) == 5

    version = warehouse.version(tables.OP_DIR)
    assert backfill(landing, warehouse, PLAN_DETAILS).isEmpty()
    assert warehouse.version(tables.OP_DIR) == version


def test_incremental_loads_with_backfill_match_full_load(spark, folders, warehouse):
    landing = Landing(spark, folders["odd"])
    for delivery in landing.split(date(2023, 4, 1)):
        ingest.run_ingestion(delivery, warehouse)
    assert not backfill_nightly(landing, warehouse).isEmpty()
    for table, statement_name in STATEMENT_BY_TABLE.items():
        assert to_multiset(
            warehouse.read(table).drop("id", "content_hash")
        ) == to_multiset(run_statement(landing.folder, statement_name))


def test_redelivered_rows_are_not_duplicated(spark, folders, warehouse):
    target_tables = [*NIGHTLY_FEEDS, *map(tables.quarantine_of, NIGHTLY_FEEDS.values())]
    ingest.run_ingestion(Landing(spark, folders["odd"]), warehouse)
    before_redelivery = [to_multiset(warehouse.read(table)) for table in target_tables]
    ingest.run_ingestion(
        Landing(spark, folders["odd"], loaded_from=date(2000, 1, 1)), warehouse
    )
    assert [
        to_multiset(warehouse.read(table)) for table in target_tables
    ] == before_redelivery
    for table in STATEMENT_BY_TABLE:
        ids = values(warehouse.read(table), "id", *tables.VERSION_ORDER)
        assert ids and ids == sorted(set(ids))


def test_restart_skips_completed_loads(spark, folders, warehouse):
    landing = Landing(spark, folders["odd"])
    ingest_with_injected_failure(landing, warehouse, stop_in=tables.OP_DIR)
    assert [warehouse.version(table) for table in NIGHTLY_FEEDS] == [1, 1, 0, 0]
    for _ in range(2):
        ingest.run_ingestion(landing, warehouse)
        assert [warehouse.version(table) for table in NIGHTLY_FEEDS] == [1, 1, 2, 1]


def test_quarantine_stores_raw_text_and_rejection_reason(loads):
    # The malformed JSON is synthetic test data.
    rejected_rows = [
        (None, "50", "[]", "missing_id"),
        (5, "50", '[{"id', "not_json"),
        (5, "б/н", "[]", "no_integer_key"),
    ]
    polls = [
        make_poll(day(1), wp_id, "title", code, prerequisites, None)
        for wp_id, code, prerequisites, _ in rejected_rows
    ]
    write_feed_file(
        loads.landing.folder,
        feeds.MARKUP,
        [*polls, *polls, make_poll(day(1), 5, "title", " 050", [], None)],
    )
    loads.annotations()
    quarantined_df = loads.warehouse.read(tables.quarantine_of(feeds.MARKUP))
    assert to_multiset(
        quarantined_df, "wp_id", "discipline_code", "prerequisites", "reason"
    ) == to_multiset(rejected_rows)
    assert values(loads.warehouse.read(tables.DISC_ANNOT), "discipline_code") == [50]


def test_unit_documents_are_inserted_once_and_never_updated(loads):
    write_feed_file(
        loads.landing.folder,
        feeds.UNIT,
        [make_poll(day(5), 7, "old", [{"id": 1, "x": 0}, {"id": 2}])],
    )
    loads.unit_disciplines()
    write_feed_file(
        loads.landing.folder,
        feeds.UNIT,
        [make_poll(day(2), 7, "new", [{"id": 3}, {"x": 0, "id": 1}])],
    )
    loads.unit_disciplines()
    assert values(loads.warehouse.read(tables.UNIT_DISC), "faculty_title", "wp_id") == [
        "old",
        "old",
        "new",
    ]


def test_descriptions_are_upserted_by_id_ignoring_stale_records(loads):
    landing = loads.landing
    warehouse = loads.warehouse
    write_feed_file(
        landing.folder,
        feeds.REGISTRY,
        [make_registry_response(2, n, "first") for n in (71, 72, 73)],
    )
    loads.plan_descriptions()
    loads.plan_descriptions(registry_id=73)
    late_poll = make_poll(
        day(1),
        72,
        200,
        {"result": [{"id": 72, "edu_program_name": "stale"}]},
        loaded=day(9),
    )
    write_feed_file(
        landing.folder, feeds.REGISTRY, [make_registry_response(9, 71, None), late_poll]
    )
    for _ in range(2):
        Loads(landing.split(day(9).date())[1], warehouse).plan_descriptions()
        assert values(
            warehouse.read(tables.UP_DESCRIPTION), "edu_program_name", "id"
        ) == [None, "first", "first"]


def test_plan_blocks_can_be_loaded_and_replaced_by_id(loads):
    landing = loads.landing
    warehouse = loads.warehouse
    write_feed_file(
        landing.folder,
        feeds.REGISTRY,
        [make_registry_response(2, n, "first") for n in (71, 72, 73)],
    )
    loads.plan_blocks([72, 73])
    assert values(warehouse.read(tables.UP_ISU), "id") == [72]
    loads.plan_blocks()
    write_feed_file(
        landing.folder, feeds.REGISTRY, [make_registry_response(9, 71, "second")]
    )
    Loads(landing.split(day(9).date())[1], warehouse).replace_plan_blocks(71)
    assert values(warehouse.read(tables.UP_ISU), "edu_program_name", "id") == [
        "second",
        "first",
    ]


def test_yearly_loads_are_isolated_by_year_and_idempotent(loads):
    years = ["2022/2023", "2023/2024"]
    write_feed_file(
        loads.landing.folder,
        feeds.PLAN_YEAR,
        [make_poll(day(1), 1, year, None, None, [{"id": 5}]) for year in years],
    )
    for year in [*years, years[0]]:
        loads.programs_by_year(year)
        loads.disciplines_by_year(year)
    for table in (tables.WP_BY_YEAR, tables.DISC_BY_YEAR):
        assert values(loads.warehouse.read(table), "academic_year") == years
