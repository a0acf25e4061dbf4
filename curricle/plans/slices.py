"""Dashboard metrics by programme, degree level, unit and academic year."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    json_array_length,
    lit,
    struct,
    transform,
)

from curricle.functions.curriculum import has_incorrect_credits, is_verified
from curricle.functions.json_fields import distinct_ids
from curricle.functions.scalars import array_or_empty
from curricle.operators.joins import skew_aware_join
from curricle.operators.ranking import newest
from curricle.plans.kpis import with_ratios
from curricle.vocabulary import APPROVED
from curricle.warehouse.tables import VERSION_ORDER


def plans_by_slice(
    plan_history: DataFrame, plans: DataFrame, year_polls: DataFrame
) -> DataFrame:
    """Count approved plans and incorrect credit totals per intake year, overall and in four slices.

    `year_polls` holds the latest poll per plan and academic year.
    """
    current_plans = newest(
        plan_history.where(col("position") == 1), ["constr_id"], VERSION_ORDER
    )
    years_taught = (
        year_polls.where(json_array_length("work_programs") > 0)
        .groupBy(col("plan_id").alias("constr_id"))
        .agg(collect_set("academic_year").alias("academic_years"))
    )
    registry_plans = plans.select(
        col("id").alias("isu_id"), "edu_program_id", "unit_id"
    )
    enriched_plans = skew_aware_join(
        current_plans.join(years_taught, "constr_id", "left"), registry_plans, "isu_id"
    )
    memberships = concat(
        array(
            _membership_struct("total", lit(None)),
            _membership_struct("level", col("qualification")),
            _membership_struct("programme", col("edu_program_id")),
            _membership_struct("programme_unit", col("unit_id")),
        ),
        transform(
            array_or_empty("academic_years"),
            lambda year: _membership_struct("academic_year", year),
        ),
    )
    counts = (
        enriched_plans.select(
            "year", "status", "qualification", "labor", inline(memberships)
        )
        .groupBy("year", "slice", "member")
        .agg(
            count("*").alias("plans"),
            count_if(is_verified("status")).alias("approved"),
            count_if(has_incorrect_credits("qualification", "labor")).alias(
                "incorrect"
            ),
        )
    )
    return with_ratios(counts, ["approved", "incorrect"], "plans")


def build_discipline_memberships(
    disciplines: DataFrame, bridge: DataFrame, plans: DataFrame, year_polls: DataFrame
) -> DataFrame:
    """Return one row per `wp_id` and group. Groups are keyed by `slice`, `member` and, for programmes, `year`."""
    null_year = lit(None).cast("int").alias("year")
    discipline_groups = array(
        _membership_struct("total", lit(None), null_year),
        _membership_struct("discipline_unit", col("unit_id"), null_year),
    )
    plan_groups = array(
        _membership_struct(
            "programme", col("edu_program_id"), col("selection_year").alias("year")
        ),
        _membership_struct("level", col("level_name"), null_year),
        _membership_struct("programme_unit", col("unit_id"), null_year),
    )
    year_groups = array(
        _membership_struct("academic_year", col("academic_year"), null_year)
    )
    plan_disciplines = skew_aware_join(
        bridge, plans.withColumnRenamed("id", "up_id"), "up_id", "inner"
    )
    year_disciplines = year_polls.select(
        "academic_year", explode(distinct_ids("work_programs")).alias("wp_id")
    )
    plan_memberships = plan_disciplines.select(
        "wp_id", inline(plan_groups)
    ).unionByName(year_disciplines.select("wp_id", inline(year_groups)))
    return disciplines.select("wp_id", inline(discipline_groups)).unionByName(
        plan_memberships.distinct()
    )


def disciplines_by_slice(disciplines: DataFrame, memberships: DataFrame) -> DataFrame:
    """Count approved and described disciplines in each group from `build_discipline_memberships`."""
    flags = disciplines.select(
        "wp_id",
        (col("wp_status") == APPROVED).alias("is_approved"),
        isnotnull("wp_description").alias("is_described"),
    )
    counts = (
        skew_aware_join(memberships, flags, "wp_id", "inner")
        .groupBy("slice", "member", "year")
        .agg(
            count("*").alias("disciplines"),
            count_if("is_approved").alias("approved"),
            count_if("is_described").alias("annotated"),
        )
    )
    return with_ratios(counts, ["approved", "annotated"], "disciplines")


def _membership_struct(
    slice_name: str, member: Column, *extra_columns: Column
) -> Column:
    return struct(
        lit(slice_name).alias("slice"),
        member.cast("string").alias("member"),
        *extra_columns
    )
