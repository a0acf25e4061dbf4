"""Tests for sketches and quantiles against exact values, and for both models against held-out labels."""

import math
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from curricle.models import approval, teaching_unit
from curricle.models.quality import MODEL_QUALITY
from curricle.queries.disciplines import approx_disciplines_by_intake
from curricle.queries.predictions import predict_plan_approval, suggest_discipline_unit
from curricle.queries.study_plans import approx_time_in_status
from curricle.sources import feeds
from curricle.sources.landing import Landing
from tests.support import (
    to_multiset,
    day,
    get_executed_plan,
    write_feed_file,
    make_poll,
    run_statement,
    values,
)

CUTOFF = datetime(2023, 5, 1)
DEADLINE = datetime(2023, 6, 30)


@pytest.fixture(params=["large", "odd", "empty"])
def folder(request, folders, data_dir):
    return {**folders, "large": str(data_dir / "sf0.1")}[request.param]


def test_distinct_disciplines_are_estimated_within_five_percent(spark, folder):
    exact = {
        row[:3]: row[3] for row in run_statement(folder, "exact_disciplines_by_intake")
    }
    estimates = {
        row[:3]: row[3] for row in approx_disciplines_by_intake(spark, folder).collect()
    }
    assert estimates == pytest.approx(exact, rel=0.05, abs=2)


def test_quantile_rank_error_is_within_one_percent(spark, folder):
    exact = dict(run_statement(folder, "status_spell_hours"))
    estimates = approx_time_in_status(spark, folder).collect()
    assert {row.status: row.spells for row in estimates} == {
        status: len(hours) for status, hours in exact.items()
    }
    for status, interval_count, *quantiles in estimates:
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.01) * interval_count), 1)
            max_rank = min(
                math.ceil((probability + 0.01) * interval_count), interval_count
            )
            assert (
                exact[status][min_rank - 1] - 1e-9
                <= estimate
                <= exact[status][max_rank - 1] + 1e-9
            )


def test_every_plan_unapproved_at_the_cutoff_is_scored(spark, folder):
    polls = sorted(
        run_statement(
            folder,
            "usable_plan_detail_polls",
            "fetched_at, fetch_id, plan_id, on_check",
        )
    )
    status_at_cutoff = {
        plan_id: status
        for fetched_at, _, plan_id, status in polls
        if fetched_at < CUTOFF
    }
    approved_ids = {
        plan_id
        for fetched_at, _, plan_id, status in polls
        if CUTOFF <= fetched_at < DEADLINE and status == "verified"
    }
    scored_df = predict_plan_approval(spark, folder)
    assert to_multiset(scored_df.drop("score")) == to_multiset(
        (p, s, p in approved_ids)
        for p, s in status_at_cutoff.items()
        if s != "verified"
    )
    assert all(0 <= score <= 1 for score in values(scored_df, "score"))


def test_approval_model_meets_minimum_auc(spark, data_dir):
    scored_df = predict_plan_approval(spark, str(data_dir / "sf0.1"))
    pos_scores = values(scored_df.where("approved"), "score")
    neg_scores = values(scored_df.where("NOT approved"), "score")
    assert min(len(pos_scores), len(neg_scores)) >= 100
    assert (
        sum((a > b) + (a == b) / 2 for a in pos_scores for b in neg_scores)
        / (len(pos_scores) * len(neg_scores))
        >= 0.6
    )


def test_polls_after_cutoff_do_not_leak_into_scores(spark, data_dir, landing):
    sample_dir = data_dir / "sf0.01"
    polls = pq.read_table(sample_dir / "plan_detail_polls.parquet").to_pylist()
    post_cutoff_overrides = {"on_check": "verified", "laboriousness": 1}
    modified_polls = [
        row | post_cutoff_overrides if row["fetched_at"] >= CUTOFF else row
        for row in polls
    ]
    write_feed_file(
        landing.folder,
        feeds.PLAN_DETAIL,
        [tuple(row.values()) for row in modified_polls],
    )
    scores = [
        to_multiset(predict_plan_approval(spark, source), "plan_id", "score")
        for source in (str(sample_dir), landing.folder)
    ]
    assert scores[0] == scores[1]


def test_approval_examples_are_built_without_sorting_json_or_duplicating_polls(landing):
    master = [{"qualification": "master"}]
    bachelor = [{"qualification": "bachelor"}]
    state_by_day = {
        1: ("in_work", master),
        3: (None, bachelor),
        5: ("verified", bachelor),
        7: ("on_rework", master),
    }
    polls = [
        make_poll(day(day_number), 1, None, status, 240, directions)
        for day_number, (status, directions) in state_by_day.items()
    ]
    write_feed_file(landing.folder, feeds.PLAN_DETAIL, polls)
    as_of_times = [day(day_number) for day_number in (1, 3, 4, 6, 8)]
    examples_df = approval.build_approval_examples(
        landing.usable(feeds.PLAN_DETAIL), as_of_times, timedelta(days=2)
    )
    assert to_multiset(examples_df) == to_multiset(
        [
            (1, day(3), "in_work", "in_work", False, False, True, False),
            (1, day(4), None, "in_work", False, False, False, True),
            (1, day(8), "on_rework", "on_rework", True, True, True, False),
        ]
    )
    aggregation, _, child_plan = (
        get_executed_plan(examples_df).partition("partial_")[2].partition("\n")
    )
    assert (
        aggregation
        and feeds.DIRECTIONS not in aggregation
        and "as_of" not in child_plan
    )


def test_every_discipline_is_assigned_a_unit_seen_in_training(spark, folder):
    rows = suggest_discipline_unit(spark, folder).collect()
    assert to_multiset(row[:1] for row in rows) == to_multiset(
        run_statement(folder, "usable_discipline_responses", "DISTINCT wp_id")
    )
    assert {row.suggested_unit_id for row in rows} <= {
        row.unit_id for row in rows if row.role == "train"
    }
    for row in rows:
        assert row.role == (
            "unknown" if row.unit_id is None else "train" if row.wp_id % 5 else "test"
        )


def test_held_out_accuracy_is_reported(spark, data_dir, warehouse):
    responses_df = Landing(spark, str(data_dir / "sf0.1")).newest(
        feeds.DISCIPLINE, "wp_id"
    )
    test_rows = (
        teaching_unit.run(responses_df, warehouse).where("role = 'test'").collect()
    )
    accuracy = sum(row.unit_id == row.suggested_unit_id for row in test_rows) / len(
        test_rows
    )
    assert len(test_rows) >= 500 and accuracy >= 0.4
    assert to_multiset(
        warehouse.read(MODEL_QUALITY), "metric", "value", "cases"
    ) == to_multiset([("accuracy", accuracy, len(test_rows))])


def test_unit_suggestions_use_text_and_ignore_held_out_labels(spark, landing):
    train_examples = {
        1: ("Лазерная оптика", 10),
        2: ("История права", 20),
        3: ("Теория права", 20),
    }
    unseen_examples = {5: ("ОПТИКА", 30), 6: ("оптика", None), 7: (None, None)}
    bodies = {
        n: {"title": title, "structural_unit": {"id": unit_id}}
        for n, (title, unit_id) in (train_examples | unseen_examples).items()
    }
    write_feed_file(
        landing.folder,
        feeds.DISCIPLINE,
        [make_poll(day(1), n, 200, body) for n, body in bodies.items()],
    )
    suggestions_df = suggest_discipline_unit(spark, landing.folder)
    assert values(suggestions_df, "suggested_unit_id", "wp_id") == [
        10,
        20,
        20,
        10,
        10,
        20,
    ]
