"""Study plan analytics computed from usable polls."""

from collections.abc import Sequence
from datetime import datetime
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_except,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    flatten,
    inline,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    posexplode,
    posexplode_outer,
    struct,
    transform,
    when,
)

from curricle.functions.curriculum import is_verified
from curricle.functions.json_fields import (
    distinct_ids,
    array_element_field,
    first_record,
    integer_field,
    read_records,
    text,
)
from curricle.functions.scalars import ratio, seconds_between
from curricle.operators.joins import skew_aware_join
from curricle.operators.nested import explode_json_results, with_column_computed_once
from curricle.operators.ranking import newest
from curricle.operators.similarity import find_similar_sets
from curricle.operators.timelines import (
    Timeline,
    as_of_join,
    filter_changed_rows,
    snapshots_as_of,
    validity_intervals,
    with_previous,
)
from curricle.sources.feeds import DIRECTIONS, DISCIPLINES, POLL_ORDER
from curricle.vocabulary import APPROVED

POLL_TIMELINE = Timeline(("plan_id",), "fetched_at", ("fetch_id",))

# The relative rank error of `percentile_approx` is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
_QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}


def extract_approval_states(details: DataFrame) -> DataFrame:
    """Return `status` and `labor` for each distinct detail poll."""
    states = details.select(
        "plan_id", *POLL_ORDER, "on_check", "laboriousness"
    ).distinct()
    return states.withColumnsRenamed({"on_check": "status", "laboriousness": "labor"})


def parse_first_direction() -> Column:
    """Parse the intake year, qualification and title of a detail poll's first direction."""
    return first_record(
        DIRECTIONS,
        year=integer_field("year", "int"),
        qualification=text("qualification"),
        title=text("title"),
    )


def get_current_plans(details: DataFrame) -> DataFrame:
    """Return the latest record and poll count for each plan."""
    counts = details.groupBy("plan_id").agg(count_distinct("fetch_id").alias("polls"))
    latest = with_column_computed_once(
        newest(details, ["plan_id"], POLL_ORDER), "direction", parse_first_direction()
    )
    latest = latest.join(counts, "plan_id")
    return latest.select(
        "plan_id",
        "fetch_id",
        "fetched_at",
        "ap_isu_id",
        col("on_check").alias("status"),
        col("laboriousness").alias("labor"),
        "direction.*",
        "polls",
    )


def build_approval_intervals(details: DataFrame) -> DataFrame:
    """Build validity intervals during which a plan's status and credit total were unchanged."""
    intervals = validity_intervals(
        extract_approval_states(details), POLL_TIMELINE, "status", "labor"
    )
    return intervals.withColumnRenamed("observations", "polls")


def build_approval_snapshots(
    details: DataFrame, timestamps: Sequence[datetime]
) -> DataFrame:
    """Return every plan's status and credit total as of each timestamp."""
    return snapshots_as_of(details, POLL_TIMELINE, timestamps).select(
        "as_of",
        "plan_id",
        col("on_check").alias("status"),
        col("laboriousness").alias("labor"),
        col("fetched_at").alias("polled_at"),
    )


def get_status_at_content_change(
    content_observations: DataFrame, details: DataFrame
) -> DataFrame:
    """Join each version of a plan's contents to its approval state as of that change."""
    polls = content_observations.withColumnsRenamed(
        {"constr_id": "plan_id", "update_ts": "fetched_at"}
    )
    versions = (
        with_previous(polls, POLL_TIMELINE, "content_hash")
        .where(~col("content_hash").eqNullSafe(col("previous.content_hash")))
        .select(
            "fetch_id", "plan_id", "fetched_at", isnotnull("previous").alias("is_edit")
        )
    )
    return as_of_join(
        versions, "fetched_at", extract_approval_states(details), POLL_TIMELINE
    ).select(
        "fetch_id",
        "plan_id",
        col("fetched_at").alias("update_ts"),
        "in_force.status",
        "in_force.labor",
        col("in_force.fetched_at").alias("polled_at"),
        (col("is_edit") & is_verified("in_force.status")).alias(
            "edited_while_approved"
        ),
    )


def estimate_time_in_status(details: DataFrame) -> DataFrame:
    """Count completed intervals per status and estimate their p50, p90 and p99 durations in hours."""
    status_changes = filter_changed_rows(
        extract_approval_states(details), POLL_TIMELINE, "status"
    )
    intervals = with_previous(
        status_changes, POLL_TIMELINE, "status", "fetched_at"
    ).where(isnotnull("previous"))
    hours = seconds_between(col("previous.fetched_at"), col("fetched_at")) / 3600
    summary = intervals.groupBy(col("previous.status").alias("status")).agg(
        count("*").alias("spells"),
        percentile_approx(hours, list(_QUANTILES.values()), _QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    quantiles = (
        col("quantiles")[index].alias(name) for index, name in enumerate(_QUANTILES)
    )
    return summary.select("status", "spells", *quantiles)


def compute_content_diff(plan_lists: DataFrame) -> DataFrame:
    """Return the disciplines added to or removed from a plan between consecutive polls."""
    contents = plan_lists.select(
        "plan_id", *POLL_ORDER, distinct_ids(DISCIPLINES).alias("held")
    ).distinct()
    current_ids = col("held")
    previous_ids = col("previous.held")

    def tag_changes(ids: Column, change_type: str) -> Column:
        return transform(
            ids,
            lambda wp_id: struct(
                wp_id.alias("wp_id"), lit(change_type).alias("change")
            ),
        )

    changes = concat(
        tag_changes(array_except(current_ids, previous_ids), "added"),
        tag_changes(array_except(previous_ids, current_ids), "removed"),
    )
    return (
        with_previous(contents, POLL_TIMELINE, "held")
        .select(
            "fetch_id",
            "plan_id",
            col("fetched_at").alias("changed_at"),
            inline(changes),
        )
        .select("fetch_id", "wp_id", "plan_id", "changed_at", "change")
    )


def zip_plan_lists(latest_lists: DataFrame) -> DataFrame:
    """Zip each plan's disciplines and directions by position, padding the shorter list with nulls."""
    disciplines = read_records(
        DISCIPLINES,
        wp_id=integer_field("id"),
        discipline_code=integer_field("discipline_code"),
        status=text("status"),
    )
    directions = read_records(
        DIRECTIONS, direction_id=integer_field("id"), year=integer_field("year", "int")
    )
    pairs = arrays_zip(disciplines.alias("discipline"), directions.alias("direction"))
    zipped = latest_lists.select("plan_id", posexplode(pairs).alias("index", "pair"))
    return zipped.select(
        "plan_id",
        (col("index") + 1).alias("position"),
        "pair.discipline.*",
        "pair.direction.*",
    )


def compute_readiness(latest_lists: DataFrame, latest_details: DataFrame) -> DataFrame:
    """Count each plan's approved and described disciplines, and flag approved plans with unapproved disciplines."""
    records = read_records(
        DISCIPLINES,
        wp_id=integer_field("id"),
        status=text("status"),
        description=text("description"),
    )
    exploded = latest_lists.select(
        "plan_id", posexplode_outer(records).alias("index", "record")
    )
    deduplicated = newest(
        exploded.select("plan_id", "index", "record.*"), ["plan_id", "wp_id"], ["index"]
    )
    counts = deduplicated.groupBy("plan_id").agg(
        count("wp_id").alias("disciplines"),
        count(when(col("status") == APPROVED, col("wp_id"))).alias("approved"),
        count(when(isnotnull("description"), col("wp_id"))).alias("described"),
    )
    statuses = latest_details.select("plan_id", col("on_check").alias("status"))
    return counts.join(statuses, "plan_id", "left").select(
        "plan_id",
        "status",
        "disciplines",
        "approved",
        "described",
        ratio("approved", "disciplines").alias("approved_ratio"),
        (is_verified("status") & (col("approved") < col("disciplines"))).alias(
            "approved_too_early"
        ),
    )


def reconcile_with_registry(
    latest_details: DataFrame, registry_responses: DataFrame
) -> DataFrame:
    """Compare each plan's intake year and credit total with its latest registry record and classify the result."""
    records = explode_json_results(
        registry_responses,
        "body",
        "result",
        ap_isu_id=integer_field("id"),
        registry_year=integer_field("selection_year", "int"),
        credits=array_element_field(
            "disciplines_blocks",
            array_element_field("disciplines", integer_field("credits")),
        ),
    )
    registry = newest(records, ["ap_isu_id"], [*POLL_ORDER, "position"]).select(
        "ap_isu_id",
        "registry_year",
        _sum_block_credits("credits").alias("registry_credits"),
        lit(True).alias("found"),
    )
    plans = latest_details.select(
        "plan_id",
        "ap_isu_id",
        parse_first_direction().year.alias("year"),
        col("laboriousness").alias("labor"),
    )
    same_year = col("year").eqNullSafe(col("registry_year"))
    same_credits = col("labor").eqNullSafe(col("registry_credits"))
    match_status = (
        when(isnull("found"), "not_in_registry")
        .when(same_year & same_credits, "match")
        .when(same_year, "credits_differ")
        .when(same_credits, "year_differs")
        .otherwise("both_differ")
    )
    joined = skew_aware_join(plans, registry, "ap_isu_id")
    return joined.select(
        *plans.columns,
        "registry_year",
        "registry_credits",
        match_status.alias("verdict"),
    )


def find_similar_plans(latest_lists: DataFrame, threshold: Fraction) -> DataFrame:
    """Find all plan pairs whose discipline sets have a Jaccard similarity of at least `threshold`."""
    contents = latest_lists.select(
        col("plan_id").alias("id"), distinct_ids(DISCIPLINES).alias("items")
    )
    return find_similar_sets(contents, threshold).withColumnsRenamed(
        {"id_a": "plan_a", "id_b": "plan_b"}
    )


def _sum_block_credits(credits_per_block: str) -> Column:
    """Sum credits across all blocks, returning null if there are no non-null values."""
    credits = array_compact(flatten(array_compact(credits_per_block)))
    initial_value = lit(None).cast("decimal(38,0)")
    return aggregate(
        credits, initial_value, lambda acc, x: coalesce(acc, lit(0)) + x
    ).try_cast("bigint")
