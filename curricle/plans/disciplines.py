"""Discipline analytics: review workflow, teaching units and prerequisites."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_union,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    date_format,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    to_date,
    when,
)

from curricle.functions.curriculum import state_code
from curricle.functions.json_fields import (
    distinct_ids,
    integer_field,
    read_values,
    text,
)
from curricle.functions.scalars import seconds_between
from curricle.operators.graphs import earliest_stages
from curricle.operators.joins import skew_aware_join
from curricle.operators.nested import explode_json_array
from curricle.operators.ranking import newest, top_n_per_key
from curricle.operators.timelines import Timeline, filter_changed_rows, with_previous
from curricle.session import materialize
from curricle.sources.feeds import DIRECTIONS, DISCIPLINES
from curricle.vocabulary import IN_REVIEW, REWORK

OBSERVATION_TIMELINE = Timeline(("wp_id",), "fetched_at", ("fetch_id", "position"))

_SECONDS_PER_DAY = 86_400
# 2^14 registers: a sketch of at most 16 KiB with a standard error below 1%.
_SKETCH_PRECISION = 14


def status_transitions(plan_lists: DataFrame) -> DataFrame:
    """Count discipline state transitions, with the mean and maximum days spent in the previous state."""
    state_starts = filter_changed_rows(
        _extract_observations(plan_lists).withColumn("state", state_code("status")),
        OBSERVATION_TIMELINE,
        "state",
    )
    transitions = with_previous(
        state_starts, OBSERVATION_TIMELINE, "state", "fetched_at"
    ).where(isnotnull("previous"))
    days_in_state = (
        seconds_between(col("previous.fetched_at"), col("fetched_at"))
        / _SECONDS_PER_DAY
    )
    return transitions.groupBy(
        col("previous.state").alias("from_state"), col("state").alias("to_state")
    ).agg(
        count("*").alias("transitions"),
        count_distinct("wp_id").alias("disciplines"),
        avg(days_in_state).alias("mean_days"),
        F.max(days_in_state).alias("max_days"),
    )


def review_backlog(
    plan_lists: DataFrame, teaching_units: DataFrame, limit_per_unit: int
) -> DataFrame:
    """Return each unit's longest-waiting disciplines in review or rework, with its total backlog size."""
    latest_changes = newest(
        filter_changed_rows(
            _extract_observations(plan_lists), OBSERVATION_TIMELINE, "status"
        ),
        ["wp_id"],
        OBSERVATION_TIMELINE.order,
    )
    backlog = materialize(
        latest_changes.where(col("status").isin(IN_REVIEW, REWORK))
        .select("wp_id", "status", col("fetched_at").alias("waiting_since"))
        .join(teaching_units, "wp_id", "left")
    )
    totals = backlog.groupBy(col("unit_id").alias("unit")).agg(
        count("*").alias("unit_waiting")
    )
    return (
        top_n_per_key(backlog, ["unit_id"], ["waiting_since", "wp_id"], limit_per_unit)
        .join(totals, col("unit_id").eqNullSafe(col("unit")))
        .select("wp_id", "unit_id", "rank", "status", "waiting_since", "unit_waiting")
    )


def compare_academic_years(
    year_polls: DataFrame, teaching_units: DataFrame, current_year: str, next_year: str
) -> DataFrame:
    """Compare each unit's disciplines across two academic years, given the latest poll per plan and year."""
    year = col("academic_year")
    slots = year_polls.where(year.isin(current_year, next_year)).select(
        year, explode(distinct_ids("work_programs")).alias("wp_id")
    )
    per_discipline = slots.groupBy("wp_id").agg(
        count_if(year == current_year).alias("now"),
        count_if(year == next_year).alias("then"),
    )
    in_current_year = col("now") > 0
    in_next_year = col("then") > 0
    return (
        per_discipline.join(teaching_units, "wp_id", "left")
        .groupBy("unit_id")
        .agg(
            count_if(in_current_year & in_next_year).alias("continuing"),
            count_if(~in_next_year).alias("ending"),
            count_if(~in_current_year).alias("starting"),
            F.sum("now").alias("current_slots"),
            F.sum("then").alias("next_slots"),
        )
    )


def unmet_prerequisites(
    latest_plan_lists: DataFrame, latest_markup: DataFrame
) -> DataFrame:
    """Find disciplines that require a skill which no other discipline in the same plan teaches."""
    plan_disciplines = latest_plan_lists.select(
        "plan_id", explode(distinct_ids(DISCIPLINES)).alias("wp_id")
    )
    # A plan's disciplines all come from one poll, so they fit in one task regardless of skew in the polls.
    by_plan = skew_aware_join(
        plan_disciplines, _skills(latest_markup), "wp_id", "inner"
    ).repartition("plan_id")
    skill = col("skill")
    skill_flags = by_plan.withColumn(
        "skill", explode(array_union("needs", "gives"))
    ).select(
        "plan_id",
        "wp_id",
        skill,
        array_contains("needs", skill).alias("needs_it"),
        array_contains("gives", skill).cast("int").alias("teaches_it"),
    )
    other_provider_count = F.sum("teaches_it").over(
        Window.partitionBy("plan_id", "skill")
    ) - col("teaches_it")
    return (
        skill_flags.withColumn("unmet_skill", when(other_provider_count == 0, skill))
        .where("needs_it")
        .groupBy("plan_id", "wp_id")
        .agg(
            count("*").alias("needed"),
            count("unmet_skill").alias("unmet"),
            F.min("unmet_skill").alias("first_unmet"),
        )
        .where(col("unmet") > 0)
    )


def prerequisite_stages(latest_markup: DataFrame) -> DataFrame:
    """Return the earliest stage at which each discipline can be taken, or null if its prerequisites cannot be met."""
    stages = earliest_stages(_skills(latest_markup).withColumnRenamed("wp_id", "id"))
    return stages.withColumnRenamed("id", "wp_id")


def monthly_sketches(plan_lists: DataFrame) -> DataFrame:
    """Count discipline mentions and build a HyperLogLog sketch of their ids per intake year and poll month."""
    polls = plan_lists.select(
        "fetch_id",
        get(read_values(DIRECTIONS, integer_field("year", "int")), 0).alias("year"),
        date_format(to_date("fetched_at"), "yyyy-MM").alias("period"),
        read_values(DISCIPLINES, integer_field("id")).alias("ids"),
    ).distinct()
    return (
        polls.select("year", "period", explode(array_compact("ids")).alias("wp_id"))
        .groupBy("year", "period")
        .agg(
            count("*").alias("mentions"),
            hll_sketch_agg("wp_id", _SKETCH_PRECISION).alias("sketch"),
        )
    )


def estimate_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct disciplines per intake year and month; period 'all' merges an intake's monthly sketches."""
    return (
        sketches.withColumn("period", explode(array("period", lit("all"))))
        .groupBy("year", "period")
        .agg(
            F.sum("mentions").alias("mentions"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("disciplines"),
        )
    )


def _extract_observations(plan_lists: DataFrame) -> DataFrame:
    exploded = explode_json_array(
        plan_lists, DISCIPLINES, wp_id=integer_field("id"), status=text("status")
    )
    return (
        exploded.where(isnotnull("wp_id"))
        .select("wp_id", *OBSERVATION_TIMELINE.order, "status")
        .distinct()
    )


def _skills(markup: DataFrame) -> DataFrame:
    return markup.select(
        "wp_id",
        distinct_ids("prerequisites").alias("needs"),
        distinct_ids("outcomes").alias("gives"),
    )
