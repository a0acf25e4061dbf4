"""Study plan queries: current state, history, registry reconciliation and similarity."""

from collections.abc import Sequence
from datetime import datetime
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from curricle.plans import study_plans
from curricle.plans.change_logs import PLAN_CONTENTS
from curricle.queries.defaults import MONTH_STARTS
from curricle.sources.feeds import PLAN_DETAIL, PLAN_LIST, REGISTRY
from curricle.sources.landing import Landing


def current_plans(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest record for each plan.

    Filters on `plan_id` are pushed down to the scan, so this also supports point lookups.
    """
    return study_plans.get_current_plans(Landing(spark, folder).usable(PLAN_DETAIL))


def plan_validity_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Return numbered versions of each plan's status and credit total with their validity intervals."""
    return study_plans.build_approval_intervals(
        Landing(spark, folder).usable(PLAN_DETAIL)
    )


def plan_monthly_snapshots(
    spark: SparkSession, folder: str, snapshot_times: Sequence[datetime] = MONTH_STARTS
) -> DataFrame:
    """Return every plan's status and credit total as of each snapshot time."""
    return study_plans.build_approval_snapshots(
        Landing(spark, folder).usable(PLAN_DETAIL), snapshot_times
    )


def plan_status_at_content_change(spark: SparkSession, folder: str) -> DataFrame:
    """Return each version of a plan's contents with its status at that time, to detect edits to approved plans."""
    landing = Landing(spark, folder)
    contents = PLAN_CONTENTS.batch(landing).observations()
    return study_plans.get_status_at_content_change(
        contents, landing.usable(PLAN_DETAIL)
    )


def plan_content_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the disciplines added to or removed from a plan in each poll."""
    return study_plans.compute_content_diff(Landing(spark, folder).usable(PLAN_LIST))


def zip_disciplines_directions(spark: SparkSession, folder: str) -> DataFrame:
    """Zip and explode each plan's discipline and direction arrays, padding the shorter one with nulls."""
    return study_plans.zip_plan_lists(
        Landing(spark, folder).newest(PLAN_LIST, "plan_id")
    )


def plan_readiness(spark: SparkSession, folder: str) -> DataFrame:
    """Report discipline approval progress per plan and flag approved plans with unapproved disciplines."""
    landing = Landing(spark, folder)
    return study_plans.compute_readiness(
        landing.newest(PLAN_LIST, "plan_id"), landing.newest(PLAN_DETAIL, "plan_id")
    )


def registry_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each plan's intake year and credit total with the registry."""
    landing = Landing(spark, folder)
    return study_plans.reconcile_with_registry(
        landing.newest(PLAN_DETAIL, "plan_id"), landing.usable(REGISTRY)
    )


def approx_time_in_status(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of the hours that plans spend in each status."""
    return study_plans.estimate_time_in_status(
        Landing(spark, folder).usable(PLAN_DETAIL)
    )


def similar_plans(
    spark: SparkSession, folder: str, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Find all pairs of plans with near-duplicate discipline sets, such as plans copied between intakes."""
    return study_plans.find_similar_plans(
        Landing(spark, folder).newest(PLAN_LIST, "plan_id"), threshold
    )
