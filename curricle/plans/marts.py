"""Denormalised tables and reports for the dashboard and the study office.

A few disciplines appear in nearly every plan, which skews the join key. All attributes of a discipline are
therefore combined into a single row first, and that row is joined to the plan bridge only once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    isnotnull,
    lit,
)

from curricle.functions.curriculum import state_name
from curricle.functions.json_fields import read_field, text
from curricle.operators.joins import (
    semi_join,
    skew_aware_join,
    never_broadcast,
    anti_join,
    skew_aware_left_join,
)
from curricle.plans.staging import DISCIPLINE_ARRAY_FIELDS
from curricle.vocabulary import BACHELOR, MASTER, SPECIALIST


def plan_statuses(
    plans: DataFrame, bridge: DataFrame, disciplines: DataFrame, units: DataFrame
) -> DataFrame:
    """Count distinct discipline codes and annotated disciplines per plan and state, for plans with a degree level."""
    per_state = (
        skew_aware_join(bridge, _with_description_flag(disciplines), "wp_id", "inner")
        .groupBy("up_id", "state_name")
        .agg(
            count_distinct("discipline_code").alias("state_count"),
            F.sum("description_flag").alias("annotated"),
        )
    )
    plans_with_level = _with_unit_title(
        _rename_id_to_up_id(plans).where(isnotnull("level_id")), units
    )
    return skew_aware_join(per_state, plans_with_level, "up_id", "inner").select(
        "edu_program_name",
        "selection_year",
        "unit_title",
        "level_name",
        *per_state.columns,
    )


def unit_statuses(
    disciplines: DataFrame, units: DataFrame, editor_bridge: DataFrame
) -> DataFrame:
    """Return every discipline with its state, unit, description flag and editor count."""
    return _with_editor_count(
        _with_unit_title(_with_description_flag(disciplines), units), editor_bridge
    ).select(
        "wp_id",
        "discipline_code",
        "wp_title",
        "state_name",
        "unit_title",
        col("description_flag").cast("smallint"),
        "number_of_editors",
    )


def office_report(
    plans: DataFrame,
    bridge: DataFrame,
    discipline_statuses: DataFrame,
    markup: DataFrame,
    intake_year: int,
    link_prefix: str,
) -> DataFrame:
    """List the disciplines in an intake's plans, given the `unit_statuses` mart. An empty plan keeps one row."""
    markup_counts = markup.select(
        "discipline_code", "prerequisites_cnt", "outcomes_cnt"
    )
    details = skew_aware_join(discipline_statuses, markup_counts, "discipline_code")
    plan_disciplines = skew_aware_left_join(
        _rename_id_to_up_id(plans).where(col("selection_year") == intake_year),
        bridge,
        "up_id",
    )
    return skew_aware_join(plan_disciplines, details, "wp_id").select(
        "up_id",
        "edu_program_name",
        "discipline_code",
        "wp_title",
        "unit_title",
        "state_name",
        coalesce("description_flag", lit(0)).alias("description_flag"),
        "prerequisites_cnt",
        "outcomes_cnt",
        coalesce("number_of_editors", lit(0)).alias("number_of_editors"),
        concat(lit(link_prefix), col("wp_id").cast("string")).alias("link"),
    )


def evaluation_tools(
    plans: DataFrame,
    bridge: DataFrame,
    disciplines: DataFrame,
    units: DataFrame,
    tools: DataFrame,
    bachelors_after: int,
    masters_after: int,
) -> DataFrame:
    """List the assessment tools of each discipline in the active plans.

    Active plans are all specialist plans, plus bachelor and master plans with an intake after the given years.
    """
    level = col("level_name")
    year = col("selection_year")
    active_plans = plans.where(
        ((level == BACHELOR.name) & (year > bachelors_after))
        | ((level == MASTER.name) & (year > masters_after))
        | (level == SPECIALIST.name)
    )
    active_plans = _with_unit_title(_rename_id_to_up_id(active_plans), units, "up_unit")
    discipline_tools = skew_aware_left_join(
        _with_unit_title(disciplines, units, "disc_unit"),
        tools.select(
            "wp_id", col("type").alias("tool_type"), col("id").alias("tool_id")
        ),
        "wp_id",
    )
    plans_with_disciplines = skew_aware_join(
        bridge, active_plans, "up_id", "inner"
    ).join(discipline_tools, "wp_id")
    empty_plans = anti_join(active_plans, bridge.select("up_id"))
    return plans_with_disciplines.unionByName(
        empty_plans, allowMissingColumns=True
    ).select(
        "up_id",
        "edu_program_name",
        "level_name",
        "selection_year",
        "up_unit",
        "discipline_code",
        "wp_title",
        "disc_unit",
        "state_name",
        "tool_type",
        "tool_id",
    )


def get_latest_snapshot(
    disc_by_year: DataFrame, snapshots: DataFrame, academic_year: str
) -> DataFrame:
    """Return the rows, if any, of an academic year's latest snapshot listed in `snapshots`."""
    latest = (
        snapshots.where(col("academic_year") == academic_year)
        .agg(F.max("snapshot"))
        .first()[0]
    )
    return disc_by_year.where(col("snapshot") == latest)


def disciplines_by_year(snapshot: DataFrame, details: DataFrame) -> DataFrame:
    """Return the disciplines in a year's snapshot with their details, sorted numerically by plan registry id."""
    discipline_details = details.select(
        col("id").alias("wp_id"),
        "discipline_code",
        col("title").alias("disc_title"),
        "description",
        read_field("structural_unit", text("title")).alias("su_title"),
        *DISCIPLINE_ARRAY_FIELDS,
        state_name("expertise_status").alias("state_name"),
    )
    # The secondary sort columns let the range partitioner split a registry id that many plans share.
    ordered = skew_aware_join(
        snapshot, never_broadcast(discipline_details), "wp_id", "inner"
    ).orderBy(asc_nulls_last("ap_isu_id"), "plan_id", "position")
    return ordered.select(
        col("ap_isu_id").cast("string"),
        col("title").alias("op_title"),
        *discipline_details.columns[1:],
    )


def missing_markup(
    markup: DataFrame, bridge: DataFrame, plans: DataFrame, intake_year: int
) -> DataFrame:
    """Count the discipline codes in an intake's plans that have an empty prerequisites or outcomes list."""
    intake_plan_ids = (
        _rename_id_to_up_id(plans)
        .where(col("selection_year") == intake_year)
        .select("up_id")
    )
    discipline_ids = semi_join(bridge, intake_plan_ids).select(col("wp_id").alias("id"))
    incomplete_markup = markup.where(
        (col("prerequisites_cnt") == 0) | (col("outcomes_cnt") == 0)
    )
    return semi_join(incomplete_markup, discipline_ids).agg(
        lit(intake_year).alias("selection_year"), count("*").alias("missing")
    )


def _rename_id_to_up_id(plans: DataFrame) -> DataFrame:
    return plans.withColumnRenamed("id", "up_id")


def _with_description_flag(disciplines: DataFrame) -> DataFrame:
    return disciplines.withColumn(
        "description_flag", isnotnull("wp_description").cast("int")
    )


def _with_unit_title(
    rows: DataFrame, units: DataFrame, output_column: str = "unit_title"
) -> DataFrame:
    titles = units.select(
        col("faculty_id").alias("unit_id"), col("unit_title").alias(output_column)
    )
    return skew_aware_join(rows, titles, "unit_id").drop("unit_id")


def _with_editor_count(disciplines: DataFrame, editor_bridge: DataFrame) -> DataFrame:
    counts = editor_bridge.groupBy("wp_id").agg(count("*").alias("number_of_editors"))
    return disciplines.join(counts, "wp_id", "left").fillna(0, ["number_of_editors"])
