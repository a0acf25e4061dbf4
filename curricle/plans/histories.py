"""Promotion of staged versions to the typed plan and discipline history tables.

A promotion run considers only each plan's latest staged version; intermediate versions between two runs
are skipped. With `replay_days`, staging is promoted as if a run had taken place every day at 04:00, which
backfills a new warehouse or catches up after an outage in one pass.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    isnull,
    json_array_length,
    lit,
    posexplode_outer,
    to_date,
)

from curricle.functions.json_fields import Field, integer_field, read_records, text
from curricle.operators.history import promote
from curricle.operators.nested import explode_json_array
from curricle.operators.ranking import newest
from curricle.operators.timelines import Timeline
from curricle.warehouse.tables import VERSION_ORDER

PROMOTION_HOUR = 4

PLAN_VERSIONS = Timeline(("constr_id",), "update_ts", ("fetch_id",))
_DISCIPLINE_DIRECTION_VERSIONS = Timeline(
    ("constr_id", "dir_constr_id"), "update_ts", ("fetch_id",)
)


def new_plan_rows(
    op_dir: DataFrame, history: DataFrame, replay_days: bool
) -> DataFrame:
    """Return rows to append to the plan history: one per direction for each change of status or credit total."""
    candidates = _get_latest_per_run(op_dir, replay_days).where(
        json_array_length("dir_list") > 0
    )
    changed = promote(
        candidates, history, PLAN_VERSIONS, "status", "labor", only_newer=replay_days
    )
    directions = explode_json_array(
        changed,
        "dir_list",
        year=integer_field("year", "int"),
        qualification=text("qualification"),
    )
    return directions.select(
        "fetch_id",
        "position",
        "constr_id",
        "isu_id",
        "status",
        "labor",
        "year",
        "qualification",
        "update_ts",
    )


def new_discipline_rows(
    dir_disc: DataFrame,
    history: DataFrame,
    replay_days: bool,
    description: Field = text("description"),
) -> DataFrame:
    """Return rows to append to the discipline history: one per status or description change within a direction.

    Every discipline of a plan belongs to every direction of that plan, or to a null direction if it has none.
    `description` specifies how to parse the description field.
    """
    directions = read_records(
        "dir_list",
        dir_constr_id=integer_field("id"),
        dir_isu_id=integer_field("ap_isu_id"),
    )
    by_direction = _get_latest_per_run(dir_disc, replay_days).select(
        *VERSION_ORDER,
        "run",
        "disc_list",
        posexplode_outer(directions).alias("direction_index", "direction"),
    )
    timeline = _DISCIPLINE_DIRECTION_VERSIONS
    deduplicate_per_run = partial(
        newest,
        keys=[*timeline.keys, "run"],
        order=[*VERSION_ORDER, "position", "direction_index"],
    )

    def explode_disciplines(condition: Column) -> DataFrame:
        return explode_json_array(
            by_direction.select("*", "direction.*").drop("direction").where(condition),
            "disc_list",
            constr_id=integer_field("id"),
            discipline_code=integer_field("discipline_code"),
            status=text("status"),
            title=text("title"),
            description=description,
        ).where(isnotnull("constr_id"))

    # Deduplication within a run and change detection across runs share one shuffle. The null direction can span any
    # number of plans, so it is first reduced to one row per discipline and run to limit skew.
    is_null_direction = isnull("dir_constr_id")
    candidates = deduplicate_per_run(
        explode_disciplines(~is_null_direction)
        .union(deduplicate_per_run(explode_disciplines(is_null_direction)))
        .repartition(*timeline.keys)
    )
    return promote(
        candidates, history, timeline, "status", "description", only_newer=replay_days
    ).select(
        "fetch_id",
        *timeline.keys,
        "dir_isu_id",
        "discipline_code",
        "status",
        "title",
        "description",
        "update_ts",
    )


def _get_latest_per_run(staged: DataFrame, replay_days: bool) -> DataFrame:
    # The cutoff is inclusive: a version staged exactly at the promotion hour belongs to that run.
    previous_run_date = to_date(
        col("update_ts") - expr(f"INTERVAL {PROMOTION_HOUR} HOURS 1 MICROSECOND")
    )
    staged_with_run = staged.withColumn(
        "run", previous_run_date if replay_days else lit(None).cast("date")
    )
    return newest(staged_with_run, ["constr_id", "run"], VERSION_ORDER)
