"""Dashboard KPIs: approved plans, incorrect credit totals, and annotated (described) and approved disciplines."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    json_array_length,
    lag,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from curricle.functions.curriculum import has_incorrect_credits, is_verified, state_code
from curricle.functions.json_fields import integer_field, read_records, text
from curricle.functions.scalars import ratio
from curricle.operators.joins import skew_aware_join
from curricle.operators.nested import with_column_computed_once
from curricle.operators.ranking import newest
from curricle.operators.timelines import Timeline, with_previous
from curricle.operators.trends import DAY, WEEK, running_counts
from curricle.vocabulary import (
    APPROVED,
    ARCHIVED,
    REQUIRED_CREDITS,
    IN_PROGRESS,
    IN_REVIEW,
    REWORK,
)
from curricle.warehouse.tables import VERSION_ORDER

# Keyed by plan in the plan history, or by discipline (across all its directions) in the discipline history.
_VERSIONS = Timeline(("constr_id",), "update_ts", ("fetch_id",))
_STATE_COLUMNS = {
    "approved": APPROVED,
    "archived": ARCHIVED,
    "in_review": IN_REVIEW,
    "rework": REWORK,
    "in_progress": IN_PROGRESS,
}


def approved_plans(plan_history: DataFrame, intake_year: int) -> DataFrame:
    """Compute the share of an intake's plans that are approved, over current versions and over all versions."""
    return _compute_plan_ratio(
        plan_history, intake_year, "approved", is_verified("status")
    )


def incorrect_credits(
    plan_history: DataFrame,
    intake_year: int,
    required_credits: Mapping[str, int] = REQUIRED_CREDITS,
) -> DataFrame:
    """Compute the share of an intake's plans with an incorrect credit total, over current and over all versions."""
    return _compute_plan_ratio(
        plan_history,
        intake_year,
        "incorrect",
        has_incorrect_credits("qualification", "labor", required_credits),
    )


def annotation_trend(discipline_history: DataFrame) -> DataFrame:
    """Compute the daily share of disciplines that have a description."""
    counts = running_counts(
        discipline_history,
        _VERSIONS,
        DAY,
        disciplines=lit(True),
        annotated=isnotnull("description"),
    )
    return counts.withColumn("ratio", ratio("annotated", "disciplines"))


def approval_trend(discipline_history: DataFrame) -> DataFrame:
    """Compute daily discipline counts by state and the approval ratio."""
    state_conditions = {
        column: state_code("status") == code for column, code in _STATE_COLUMNS.items()
    }
    counts = running_counts(
        discipline_history, _VERSIONS, DAY, disciplines=lit(True), **state_conditions
    )
    return counts.withColumn("ratio", ratio("approved", "disciplines"))


def markup_trend(disc_annot: DataFrame) -> DataFrame:
    """Compute the daily share of discipline codes that list both prerequisites and outcomes."""
    has_markup = (json_array_length("prerequisites") > 0) & (
        json_array_length("outcomes") > 0
    )
    code_timeline = Timeline(("discipline_code",), "update_ts", ("fetch_id",))
    counts = running_counts(
        disc_annot, code_timeline, DAY, codes=lit(True), marked=has_markup
    )
    return counts.withColumn("ratio", ratio("marked", "codes"))


def trend_by_group(discipline_history: DataFrame, groups: DataFrame) -> DataFrame:
    """Compute weekly counts and ratios of approved and annotated disciplines per group.

    `groups` contains `wp_id` and the grouping columns.
    """
    return _weekly_ratios(
        discipline_history,
        _VERSIONS,
        groups=groups.withColumnRenamed("wp_id", "constr_id"),
    )


def trend_by_direction(
    discipline_history: DataFrame, directions: DataFrame
) -> DataFrame:
    """Compute weekly approval and annotation metrics per direction, repeated for each of its intake years.

    A discipline is counted using its latest version in that direction, even after it is removed from its plan.
    """
    direction_timeline = Timeline(
        ("constr_id", "dir_constr_id"), "update_ts", ("fetch_id",)
    )
    weekly_ratios = _weekly_ratios(
        discipline_history, direction_timeline, by=["dir_constr_id"]
    )
    return _with_group_labels(
        weekly_ratios, directions.withColumnRenamed("constr_id", "dir_constr_id")
    )


def trend_by_editor(
    discipline_history: DataFrame, editor_bridge: DataFrame, editors: DataFrame
) -> DataFrame:
    """Compute weekly approval and annotation metrics per editor; disciplines without one are grouped under null."""
    editor_names = editors.select(
        col("id").alias("editor_id"), "username", "first_name", "last_name"
    )
    return _with_group_labels(
        trend_by_group(discipline_history, editor_bridge), editor_names
    )


def discipline_trend_by_plan(dir_disc: DataFrame) -> DataFrame:
    """Compute weekly approval and annotation metrics for the disciplines in each plan as of that week.

    Counts are computed within each version's row to avoid shuffling disciplines. For duplicates, the last entry is used.
    """
    entries = read_records(
        "disc_list",
        id=integer_field("id"),
        status=text("status"),
        description=text("description"),
    )
    versions = dir_disc.select(
        col("constr_id").alias("plan_id"), *VERSION_ORDER, "disc_list"
    )
    versions = with_column_computed_once(
        versions, "entries", sort_array(transform(entries, _ranked_entry))
    )
    unique_entries = expr(
        "filter(entries, (entry, at) -> entry.id IS NOT NULL AND NOT entry.id <=> get(entries, at + 1).id)"
    )
    counts = running_counts(
        versions,
        Timeline(("plan_id",), "update_ts", ("fetch_id",)),
        WEEK,
        by=["plan_id"],
        disciplines=size(unique_entries),
        approved=size(F.filter(unique_entries, lambda entry: entry.approved)),
        annotated=size(F.filter(unique_entries, lambda entry: entry.annotated)),
    )
    return with_ratios(counts, ["approved", "annotated"], "disciplines")


def daily_figures(
    plan_history: DataFrame, discipline_history: DataFrame, intake_year: int
) -> DataFrame:
    """Compute the end-of-day `hits` and `total` of each headline KPI for every day of its history."""
    in_intake = col("year") == intake_year
    version_counts = plan_history.groupBy("constr_id", *VERSION_ORDER).agg(
        count_if(in_intake).alias("total"),
        *(
            count_if(in_intake & condition).alias(kpi)
            for kpi, condition in _plan_metrics().items()
        ),
    )
    daily_counts = (
        running_counts(
            version_counts,
            _VERSIONS,
            DAY,
            **{name: col(name) for name in ("total", *_plan_metrics())},
        ),
        running_counts(
            discipline_history, _VERSIONS, DAY, total=lit(True), **_discipline_metrics()
        ),
    )
    plan_kpis, discipline_kpis = (
        counts.unpivot(["day", "total"], None, "kpi", "hits") for counts in daily_counts
    )
    return plan_kpis.union(discipline_kpis).select("kpi", "day", "hits", "total")


def plan_trend(
    plan_history: DataFrame,
    intake_year: int,
    required_credits: Mapping[str, int] = REQUIRED_CREDITS,
) -> DataFrame:
    """Count an intake's total, approved and incorrect-credit plans per day, using each plan's first direction."""
    in_intake = col("year") == intake_year
    counts = running_counts(
        plan_history.where(col("position") == 1),
        _VERSIONS,
        DAY,
        plans=in_intake,
        approved=in_intake & is_verified("status"),
        incorrect=in_intake
        & has_incorrect_credits("qualification", "labor", required_credits),
    )
    return with_ratios(counts, ["approved", "incorrect"], "plans")


def plan_changes(plan_history: DataFrame) -> DataFrame:
    """Return every change to a plan's status or credit total, with the old and new values."""
    versions = plan_history.where(col("position") == 1)
    # A plan has at most one version per promotion run, so the number of runs bounds the window partition size.
    previous_version = lag(struct("update_ts", "status", "labor")).over(
        Window.partitionBy("constr_id").orderBy(*VERSION_ORDER)
    )
    same_status = col("status").eqNullSafe(col("old.status"))
    same_labor = col("labor").eqNullSafe(col("old.labor"))
    return (
        versions.withColumn("old", previous_version)
        .where(isnotnull("old"))
        .select(
            "fetch_id",
            "constr_id",
            "update_ts",
            col("old.update_ts").alias("previous_ts"),
            col("old.status").alias("old_status"),
            col("status").alias("new_status"),
            col("old.labor").alias("old_labor"),
            col("labor").alias("new_labor"),
            (col("labor").cast("bigint") - col("old.labor")).alias("labor_delta"),
            when(same_labor, "status")
            .when(same_status, "labor")
            .otherwise("both")
            .alias("changed"),
        )
    )


def discipline_changes(discipline_history: DataFrame) -> DataFrame:
    """Return every change to a discipline's status or description, deduplicated across its directions."""
    versions = discipline_history.select(
        "constr_id", *VERSION_ORDER, "status", sha2("description", 256).alias("text")
    ).distinct()
    old_hash = col("previous.text")
    new_hash = col("text")
    description_change = (
        when(old_hash.eqNullSafe(new_hash), "none")
        .when(old_hash.isNull(), "added")
        .when(new_hash.isNull(), "removed")
        .otherwise("edited")
    )
    return (
        with_previous(versions, _VERSIONS, "status", "text")
        .where(struct("status", "text") != col("previous"))
        .select(
            "constr_id",
            "fetch_id",
            "update_ts",
            col("previous.status").alias("old_status"),
            col("status").alias("new_status"),
            description_change.alias("description_change"),
        )
    )


def dashboard(
    plan_history: DataFrame, discipline_history: DataFrame, intake_year: int
) -> DataFrame:
    """Return the current values of the four headline KPIs, one row per KPI."""
    plans = _flag_current(plan_history).where(
        col("is_current") & (col("year") == intake_year)
    )
    disciplines = newest(discipline_history, ["constr_id"], VERSION_ORDER)
    plan_kpis = _aggregate_kpi_counts(plans, **_plan_metrics())
    discipline_kpis = _aggregate_kpi_counts(disciplines, **_discipline_metrics())
    return plan_kpis.unionByName(discipline_kpis).withColumn(
        "ratio", ratio("hits", "total")
    )


def with_ratios(
    counts: DataFrame, numerators: Sequence[str], denominator: str
) -> DataFrame:
    """Add a `<numerator>_ratio` column for each of the numerator columns."""
    return counts.withColumns(
        {
            f"{numerator}_ratio": ratio(numerator, denominator)
            for numerator in numerators
        }
    )


def _plan_metrics() -> dict[str, Column]:
    return {
        "approved_plans": is_verified("status"),
        "incorrect_credits": has_incorrect_credits("qualification", "labor"),
    }


def _discipline_metrics() -> dict[str, Column]:
    return {
        "annotated_disciplines": isnotnull("description"),
        "approved_disciplines": col("status") == APPROVED,
    }


def _weekly_ratios(
    history: DataFrame,
    timeline: Timeline,
    groups: DataFrame | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    metrics = {
        "approved": col("status") == APPROVED,
        "annotated": isnotnull("description"),
    }
    counts = running_counts(
        history, timeline, WEEK, groups, by, disciplines=lit(True), **metrics
    )
    return with_ratios(counts, list(metrics), "disciplines")


def _with_group_labels(weekly_ratios: DataFrame, labels: DataFrame) -> DataFrame:
    """Join `labels`, whose first column is the group key, to the weekly ratios, placing the labels after that key."""
    week_column, group_column, *metric_columns = weekly_ratios.columns
    return skew_aware_join(weekly_ratios, labels, group_column).select(
        week_column, *labels.columns, *metric_columns
    )


def _ranked_entry(entry: Column, position: Column) -> Column:
    flags = (entry.status == APPROVED).alias(
        "approved"
    ), entry.description.isNotNull().alias("annotated")
    return struct(entry.id.alias("id"), position.alias("position"), *flags)


def _flag_current(plan_history: DataFrame) -> DataFrame:
    # A plan has at most one version per promotion run, so the number of runs bounds the window partition size.
    latest_version = F.max(struct(*VERSION_ORDER)).over(Window.partitionBy("constr_id"))
    return plan_history.withColumn(
        "is_current", struct(*VERSION_ORDER) == latest_version
    )


def _compute_plan_ratio(
    plan_history: DataFrame, intake_year: int, metric_name: str, condition: Column
) -> DataFrame:
    basis_filters = {"current": col("is_current"), "all_versions": lit(True)}
    per_basis = [
        struct(
            lit(basis).alias("basis"),
            count_if(basis_filter).alias("total"),
            count_if(basis_filter & condition).alias(metric_name),
        )
        for basis, basis_filter in basis_filters.items()
    ]
    intake_plans = _flag_current(plan_history).where(col("year") == intake_year)
    counts = intake_plans.agg(array(*per_basis).alias("bases")).select(inline("bases"))
    return counts.withColumn("ratio", ratio(metric_name, "total"))


def _aggregate_kpi_counts(rows: DataFrame, **conditions: Column) -> DataFrame:
    count_exprs = [
        count_if(condition).alias(kpi) for kpi, condition in conditions.items()
    ]
    counts = rows.agg(count("*").alias("total"), *count_exprs)
    return counts.unpivot("total", list(conditions), "kpi", "hits").select(
        "kpi", "hits", "total"
    )
