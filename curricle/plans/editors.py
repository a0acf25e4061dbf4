"""Workload and team analytics for discipline editors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull

from curricle.operators.graphs import connected_components
from curricle.operators.joins import skew_aware_join
from curricle.operators.reach import count_reachable_targets
from curricle.vocabulary import IN_PROGRESS, IN_REVIEW, REWORK


def workload(
    editor_bridge: DataFrame, disciplines: DataFrame, plan_bridge: DataFrame
) -> DataFrame:
    """Count each editor's disciplines (total, sole-editor, unapproved and undescribed) and the plans containing them."""
    progress_flags = disciplines.select(
        "wp_id",
        col("wp_status").isin(IN_PROGRESS, IN_REVIEW, REWORK).alias("is_unapproved"),
        isnull("wp_description").alias("is_undescribed"),
    )
    per_discipline = (
        editor_bridge.groupBy("wp_id")
        .agg(count("*").alias("editors"))
        .join(progress_flags, "wp_id", "left")
    )
    per_editor = (
        skew_aware_join(editor_bridge, per_discipline, "wp_id")
        .groupBy("editor_id")
        .agg(
            count("*").alias("disciplines"),
            count_if(col("editors") == 1).alias("sole_editor"),
            count_if("is_unapproved").alias("unapproved"),
            count_if("is_undescribed").alias("undescribed"),
        )
    )
    plan_counts = count_reachable_targets(
        editor_bridge.select("editor_id", "wp_id"), plan_bridge.select("up_id", "wp_id")
    )
    return per_editor.join(
        plan_counts.toDF("editor_id", "plans"), "editor_id", "left"
    ).fillna(0, ["plans"])


def teams(editor_bridge: DataFrame) -> DataFrame:
    """Group editors into teams: connected components over shared disciplines, identified by their smallest editor id.

    Linking a discipline's editors to the one with the smallest id gives the same components as linking all pairs.
    """
    min_editor_ids = editor_bridge.groupBy("wp_id").agg(
        F.min("editor_id").alias("lead")
    )
    edges = skew_aware_join(editor_bridge, min_editor_ids, "wp_id")
    components = connected_components(edges.select("editor_id", "lead"))

    lead_counts = edges.groupBy("editor_id").agg(
        count_if(col("editor_id") == col("lead")).alias("led")
    )
    members = lead_counts.join(
        components, col("editor_id") == col("node"), "left"
    ).select("editor_id", coalesce("component", "editor_id").alias("team_id"), "led")
    team_sizes = members.groupBy("team_id").agg(
        count("*").alias("team_size"), F.sum("led").alias("team_disciplines")
    )
    return skew_aware_join(members, team_sizes, "team_id").select(
        "editor_id", *team_sizes.columns
    )
