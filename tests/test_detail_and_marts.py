"""Tests for the detail layer, marts and KPIs against hand-computed results."""

import pytest

from curricle.jobs import detail, ingest
from curricle.plans import kpis, marts
from curricle.sources import feeds
from curricle.sources.landing import Landing
from curricle.warehouse import tables
from tests.support import to_multiset, day, make_df, values

DIRECTION = [{"id": 8, "year": 2023, "qualification": "bachelor"}]


def make_plan_history(spark, *rows):
    """Build a plan history from (plan_id, status, qualification, total_credits) tuples, oldest first."""
    history_rows = [
        (n, n, 1, plan_id, None, status, total_credits, 2023, qualification, day(n))
        for n, (plan_id, status, qualification, total_credits) in enumerate(
            rows, start=1
        )
    ]
    return make_df(spark, tables.MY_UP.columns, history_rows)


@pytest.mark.parametrize("replay_days", [False, True])
def test_detail_run_is_idempotent(spark, folders, warehouse, replay_days):
    ingest.run_ingestion(Landing(spark, folders["odd"]), warehouse)
    detail.run_detail(warehouse, staged_before=day(90), replay_days=replay_days)
    detail.run_detail(warehouse, replay_days=replay_days)
    detail_tables = (*detail.DIMENSIONS, *detail.HISTORIES)
    before_rerun = [to_multiset(warehouse.read(table)) for table in detail_tables]
    detail.run_detail(warehouse, replay_days=replay_days)
    assert [
        to_multiset(warehouse.read(table)) for table in detail_tables
    ] == before_rerun
    for table in detail.HISTORIES:
        ids = values(warehouse.read(table), "id")
        assert ids and len(ids) == len(set(ids))


def test_length_violations_are_reported_without_truncation(spark, warehouse, caplog):
    editors = [
        (1, "я" * 50, None, None, "e" * 51, "123456"),
        (2, "u", "😀" * 50, None, None, "123456 "),
    ]
    detail.validate_and_replace(
        warehouse, tables.EDITORS, make_df(spark, tables.EDITORS.columns, editors)
    )
    assert to_multiset(warehouse.read(tables.EDITORS)) == to_multiset(editors)
    violations_df = warehouse.read(tables.length_violations_table(tables.EDITORS))
    assert to_multiset(violations_df) == to_multiset(
        [("email", 1, "e" * 51, 51, 50), ("isu_number", 2, "123456 ", 7, 6)]
    )
    assert "dds.editors has 2 values" in caplog.text


def test_merging_editors_overwrites_with_null_and_is_idempotent(spark, warehouse):
    def make_editors_df(*rows):
        return make_df(
            spark,
            tables.EDITORS.columns,
            [(*row, None, None, None, None) for row in rows],
        )

    warehouse.replace(tables.EDITORS, make_editors_df((1, "a"), (2, "b"), (3, "c")))
    updates_df = make_editors_df((2, "b"), (3, None), (4, "d"))
    for expected_actions in (
        ["kept", "unchanged", "updated", "inserted"],
        ["kept", "unchanged", "unchanged", "unchanged"],
    ):
        assert (
            values(detail.merge_editors(warehouse, updates_df), "action", "id")
            == expected_actions
        )
    assert values(warehouse.read(tables.EDITORS), "username", "id") == [
        "a",
        "b",
        None,
        "d",
    ]


def test_approved_share_uses_current_plan_version(spark):
    history_df = make_plan_history(
        spark, (1, "in_work", "master", 120), (1, "verified", "master", 120)
    )
    assert to_multiset(kpis.approved_plans(history_df, 2023)) == to_multiset(
        [("current", 1, 1, 1.0), ("all_versions", 2, 1, 0.5)]
    )
    assert to_multiset(kpis.approved_plans(history_df, 2019)) == to_multiset(
        [("current", 0, 0, None), ("all_versions", 0, 0, None)]
    )


def test_credit_check_does_not_flag_null_totals_or_unconfigured_qualifications(spark):
    totals = [("bachelor", 240), ("bachelor", 239), ("bachelor", None)]
    totals += [("master", 120), ("master", 240), ("specialist", 1)]
    history_df = make_plan_history(
        spark, *((plan_id, None, *total) for plan_id, total in enumerate(totals))
    )
    assert to_multiset(
        kpis.incorrect_credits(history_df, 2023), "total", "incorrect"
    ) == {(6, 2): 2}
    assert to_multiset(
        kpis.incorrect_credits(history_df, 2023, {"specialist": 300}),
        "total",
        "incorrect",
    ) == {(6, 1): 2}
