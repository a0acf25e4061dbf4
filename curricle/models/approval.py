"""Predict which unapproved plans will be approved soon, so that the study office can follow up on the rest.

The model is a tree of approval rates. Each level splits plans on one feature, and each branch's rate is smoothed
towards its parent's, so rare and unseen combinations fall back to a more general estimate. The model stores only
counts: training is a single aggregation, and the same polls always produce the same scores.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from curricle.functions.curriculum import has_incorrect_credits, is_verified
from curricle.functions.scalars import is_true, moment
from curricle.models.quality import report_quality
from curricle.operators.joins import skew_aware_join
from curricle.operators.nested import with_column_computed_once
from curricle.plans.study_plans import parse_first_direction
from curricle.session import materialize
from curricle.sources.feeds import POLL_ORDER
from curricle.warehouse import Table, Warehouse

APPROVAL_MODEL = Table(
    "models.plan_approval", "branch array<string>, plans bigint, approved bigint"
)

# Listed in the tree's split order.
_FEATURE_COLUMNS = ("known_status", "has_moved", "was_verified", "wrong_credits")
# Pseudo-count given to the parent's rate when smoothing a branch.
_PARENT_PRIOR_WEIGHT = 20
_TRAINING_MOMENTS = 4
_TRAINING_STEP = timedelta(days=10)


def run(
    details: DataFrame, warehouse: Warehouse, cutoff: datetime, horizon: timedelta
) -> DataFrame:
    """Train and store the model, score the plans unapproved at `cutoff`, and report the area under the ROC curve.

    Training uses snapshots from at least `horizon` before the cutoff, so all their labels are known by the cutoff.
    """
    training_times = [
        cutoff - horizon - _TRAINING_STEP * step for step in range(_TRAINING_MOMENTS)
    ]
    examples = materialize(
        build_approval_examples(details, [*training_times, cutoff], horizon)
    )
    is_at_cutoff = col("as_of") == moment(cutoff)
    warehouse.replace(APPROVAL_MODEL, train(examples.where(~is_at_cutoff)))
    scored = materialize(
        score(examples.where(is_at_cutoff), warehouse.read(APPROVAL_MODEL))
    )

    num_plans, num_approved = scored.agg(count("*"), count_if("approved")).first()
    auc = _area_under_roc(scored) if 0 < num_approved < num_plans else None
    report_quality(warehouse, APPROVAL_MODEL, "area_under_roc", auc, num_plans)
    return scored


def build_approval_examples(
    details: DataFrame, as_of_times: Sequence[datetime], horizon: timedelta
) -> DataFrame:
    """Build point-in-time features for the plans unapproved at each `as_of`, labelled by approval within `horizon`.

    The aggregation sorts each task's polls, so all timestamps are computed in one pass, without the JSON payload.
    """
    as_of_times = sorted(set(as_of_times))
    is_candidate = (col("fetched_at") < moment(as_of_times[-1])) & ~is_verified(
        "on_check"
    )
    polls = with_column_computed_once(
        details,
        "qualification",
        when(is_candidate, parse_first_direction().qualification),
    )
    polls = polls.withColumn(
        "wrong_credits", has_incorrect_credits("qualification", "laboriousness")
    )
    plans = polls.groupBy("plan_id").agg(
        array(*(_example_as_of(as_of, horizon) for as_of in as_of_times)).alias("cases")
    )
    return (
        plans.select("plan_id", inline("cases"))
        .where(isnotnull("newest") & ~is_verified("newest.on_check"))
        .select("*", "newest.*")
        .select(
            "plan_id",
            "as_of",
            col("on_check").alias("status"),
            *_FEATURE_COLUMNS,
            "approved"
        )
    )


def train(examples: DataFrame) -> DataFrame:
    """Count the examples and approvals for every branch of the tree."""
    exploded = examples.select(explode(_tree_path()).alias("branch"), "approved")
    return exploded.groupBy("branch").agg(
        count("*").alias("plans"), count_if("approved").alias("approved")
    )


def score(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Estimate each example's approval probability by updating a 0.5 prior along its root-to-leaf path."""
    counts = model.select(
        "branch",
        struct(size("branch").alias("depth"), "plans", "approved").alias("counts"),
    )
    probability = aggregate(
        sort_array(collect_list("counts")),
        lit(0.5),
        lambda prior, branch: (branch.approved + prior * _PARENT_PRIOR_WEIGHT)
        / (branch.plans + _PARENT_PRIOR_WEIGHT),
    )
    joined = skew_aware_join(
        examples.withColumn("branch", explode(_tree_path())), counts, "branch"
    )
    return joined.groupBy("plan_id", "status", "approved").agg(
        probability.alias("score")
    )


def _example_as_of(as_of: datetime, horizon: timedelta) -> Column:
    """Aggregate a plan's polls into its features at `as_of` and a label for approval within `horizon`."""
    is_observed, is_before_deadline = (
        col("fetched_at") < moment(end) for end in (as_of, as_of + horizon)
    )
    known_status = when(is_observed, col("on_check"))
    return struct(
        moment(as_of).alias("as_of"),
        F.max(
            when(is_observed, struct(*POLL_ORDER, "on_check", "wrong_credits"))
        ).alias("newest"),
        F.max(
            when(known_status.isNotNull(), struct(*POLL_ORDER, "on_check"))
        ).on_check.alias("known_status"),
        is_true(F.min(known_status) != F.max(known_status)).alias("has_moved"),
        bool_or(is_observed & is_verified("on_check")).alias("was_verified"),
        bool_or(~is_observed & is_before_deadline & is_verified("on_check")).alias(
            "approved"
        ),
    )


def _tree_path() -> Column:
    """Return an example's root-to-leaf path: every prefix of its feature values, starting with the empty one."""
    features = array(*(col(name).cast("string") for name in _FEATURE_COLUMNS))
    return array(
        *(F.slice(features, 1, depth) for depth in range(len(_FEATURE_COLUMNS) + 1))
    )


def _area_under_roc(scored: DataFrame) -> float:
    labelled = scored.select("score", col("approved").cast("double").alias("label"))
    return BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(labelled)
