"""Live study plan tables. Polls can arrive weeks late and must still be processed, so there is no watermark."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from curricle.functions.curriculum import has_incorrect_credits, is_verified
from curricle.functions.scalars import is_true, moment
from curricle.operators.history import (
    STORED,
    classify_changes,
    filter_newer_than_stored,
)
from curricle.operators.joins import KeySet, semi_join, skew_aware_join
from curricle.operators.nested import with_column_computed_once
from curricle.operators.ranking import newest
from curricle.plans.change_logs import PLAN_DETAILS, PollBatch
from curricle.plans.study_plans import POLL_TIMELINE, parse_first_direction
from curricle.session import materialize
from curricle.sources import feeds
from curricle.streaming.follower import Follower
from curricle.warehouse import Table, Warehouse

_POLL_SCHEMA = "fetch_id bigint, constr_id bigint, status string, labor int, update_ts timestamp_ntz, content_hash binary"

# Every valid poll, without its JSON. All are kept because a late poll can turn a dropped duplicate into a change.
PLAN_POLLS = Table("live.plan_polls", _POLL_SCHEMA)
PLAN_VERSIONS = Table("live.plan_versions", _POLL_SCHEMA, key=("constr_id",))
RATED_PLANS = Table(
    "live.rated_plans",
    "plan_id bigint, fetched_at timestamp_ntz, fetch_id bigint, year int, qualification string, "
    "is_approved boolean, is_incorrect boolean",
    key=("plan_id",),
)
PLAN_KPIS = Table(
    "live.plan_kpis",
    "year int, qualification string, plans bigint, approved bigint, incorrect bigint",
)


def follow_plan_changes(runner: Follower) -> StreamingQuery:
    """Start a stream that maintains the change history in `PLAN_VERSIONS`, regardless of poll arrival order."""
    return runner.follow("plan_changes", feeds.PLAN_DETAIL, revise_plan_versions)


def revise_plan_versions(warehouse: Warehouse, batch: DataFrame) -> None:
    """Rebuild the history of each plan in the batch, starting from its earliest new poll."""
    change_log = PLAN_DETAILS
    columns = PLAN_VERSIONS.empty(batch.sparkSession).columns
    polls = materialize(PollBatch(change_log, batch).observations().select(*columns))
    plans = KeySet(
        polls.groupBy("constr_id").agg(F.min("update_ts").alias("since")), "constr_id"
    )
    if not plans.count:
        return
    # Filter on a literal so that Parquet predicate pushdown can skip older loads.
    earliest = plans.rows.agg(F.min("since")).first()[0]
    recent = warehouse.read(PLAN_POLLS, plans).where(
        col("update_ts") >= moment(earliest)
    )
    warehouse.append(PLAN_POLLS, polls)

    versions = warehouse.read(PLAN_VERSIONS, plans)
    cutoffs = plans.rows
    before_cutoff = col("update_ts") < col("since")
    prior_versions = (
        skew_aware_join(versions, cutoffs, "constr_id", "inner")
        .where(before_cutoff)
        .drop("since")
    )
    polls_to_reprocess = (
        skew_aware_join(recent, cutoffs, "constr_id", "inner")
        .where(~before_cutoff)
        .drop("since")
    )
    outcomes = classify_changes(
        polls.unionByName(polls_to_reprocess).distinct(),
        prior_versions,
        change_log.timeline,
        *change_log.tracked,
    )
    warehouse.upsert(
        PLAN_VERSIONS,
        prior_versions.unionByName(
            outcomes.where(col("outcome") == STORED).drop("outcome")
        ),
    )


def follow_plan_kpis(runner: Follower) -> StreamingQuery:
    """Start a stream that maintains `PLAN_KPIS` from each plan's latest poll, which is stored in `RATED_PLANS`."""
    return runner.start(
        "plan_counts",
        runner.source(feeds.PLAN_DETAIL),
        partial(recount_plans, runner.warehouse),
    )


def recount_plans(warehouse: Warehouse, batch: DataFrame) -> None:
    """For each plan with a newer poll, decrement its old group's counts and increment its new group's counts."""
    latest_polls = newest(
        feeds.PLAN_DETAIL.usable(batch), ["plan_id"], feeds.POLL_ORDER
    )
    latest_polls = with_column_computed_once(
        latest_polls, "direction", parse_first_direction()
    ).select(
        "plan_id",
        *feeds.POLL_ORDER,
        "direction.year",
        "direction.qualification",
        is_true(is_verified("on_check")).alias("is_approved"),
        is_true(
            has_incorrect_credits("direction.qualification", "laboriousness")
        ).alias("is_incorrect"),
    )
    incoming = KeySet(latest_polls, "plan_id")
    existing = materialize(warehouse.read(RATED_PLANS, incoming))
    updates = filter_newer_than_stored(incoming.rows, existing, POLL_TIMELINE)
    superseded = semi_join(existing, updates.select("plan_id"))
    deltas = _to_signed_counts(updates, +1).union(_to_signed_counts(superseded, -1))
    if warehouse.version(RATED_PLANS):
        deltas = deltas.union(warehouse.read(PLAN_KPIS))
    counts = deltas.groupBy("year", "qualification").agg(
        *(F.sum(name).alias(name) for name in deltas.columns[2:])
    )
    # The counts are updated once per `RATED_PLANS` version, so a batch that is replayed after this write skips it.
    warehouse.replace(
        PLAN_KPIS,
        counts.where(col("plans") > 0),
        f"after {warehouse.version(RATED_PLANS)}",
    )
    warehouse.upsert(RATED_PLANS, updates)


def _to_signed_counts(plans: DataFrame, sign: int) -> DataFrame:
    flags = {
        "plans": lit(True),
        "approved": col("is_approved"),
        "incorrect": col("is_incorrect"),
    }
    counts = ((sign * flag.cast("bigint")).alias(name) for name, flag in flags.items())
    return plans.select("year", "qualification", *counts)
