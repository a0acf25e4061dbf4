"""Scalability tests for physical plans: skew handling, shuffle volume, no Python UDFs, and scan pushdown."""

import sys
from functools import partial
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    count,
    explode,
    expr,
    lit,
    spark_partition_id,
)

from curricle.operators.graphs import earliest_stages
from curricle.operators.joins import semi_join, skew_aware_join, skew_aware_left_join
from curricle.operators.ranking import newest
from curricle.operators.timelines import Timeline, with_previous
from curricle.operators.trends import DAY, running_counts
from curricle.plans import editors, histories
from curricle.queries import disciplines, kpis, quality, study_plans
from curricle.session import broadcast_value, get_shared_folder
from curricle.sources import feeds
from curricle.sources.landing import Landing
from curricle.warehouse import Table, tables
from tests.support import to_multiset, day, get_executed_plan

# Make a few megabytes behave like a large table, and keep Spark's default skew handling.
LARGE_SCALE_CONFIG = {
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.shuffle.partitions": "32",
}
ROWS = 300_000


@pytest.fixture
def skewed(spark, with_settings):
    """Yield a DataFrame with one row per second, except that every third row has key 0 and the same timestamp."""
    with with_settings(LARGE_SCALE_CONFIG):
        yield spark.range(ROWS).selectExpr(
            "id",
            "if(id % 3 = 0, 0, id % 5000) AS key",
            "TIMESTAMP_NTZ '2023-01-01' + make_dt_interval(0, 0, 0, if(id % 3 = 0, 0, id)) AS time",
        )


def test_skewed_key_is_distributed_across_tasks_after_join(skewed):
    joined_df = semi_join(skewed, skewed.select("key"))
    lagged_df = with_previous(joined_df, Timeline(("key",), "time", ("id",)), "id")
    partition_counts = [
        row_count
        for _, row_count in lagged_df.groupBy(spark_partition_id())
        .agg(count("previous"))
        .collect()
    ]
    assert max(partition_counts) < ROWS / 10
    assert sum(partition_counts) == ROWS - 5000


def test_join_between_aggregations_splits_skewed_partition(skewed):
    joined_df = skew_aware_join(skewed, skewed.groupBy("key").count(), "key")
    assert "skew=true" in get_executed_plan(
        joined_df.groupBy("key").agg(F.sum(col("count") + col("id")))
    )


def test_left_join_splits_skewed_partition_on_right_side(spark, skewed):
    joined_df = skew_aware_left_join(spark.range(6000).toDF("key"), skewed, "key")
    assert "skew=true" in get_executed_plan(joined_df.agg(F.sum("id")))
    assert joined_df.count() == ROWS + 1000


def test_workload_avoids_join_fanout_for_discipline_in_every_plan(spark):
    links_df = spark.range(1, 100_001).select(
        "id", explode(array("id", lit(0))).alias("wp_id")
    )
    workload_df = editors.workload(
        links_df.toDF("editor_id", "wp_id"),
        tables.WP.empty(spark),
        links_df.toDF("up_id", "wp_id"),
    )
    assert to_multiset(
        workload_df.groupBy("disciplines", "sole_editor", "plans").count()
    ) == to_multiset([(2, 1, 100_000, 100_000)])


def test_workload_avoids_join_fanout_for_multiple_skewed_disciplines(
    spark, shuffled_rows
):
    # Each editor and plan has one unique discipline, plus the shared ones selected by using its ID as a bitmask.
    shared_ids = expr(
        "filter(array(-1, -2, -3, -4), wp_id -> getbit(id, -1 - wp_id) = 1)"
    )
    links_df = spark.range(100_000).select(
        "id", explode(array_append(shared_ids.cast("array<long>"), col("id")))
    )
    result_rows = []

    def count_plans():
        editor_links_df = links_df.toDF("editor_id", "wp_id")
        plan_links_df = links_df.toDF("up_id", "wp_id")
        result_rows.extend(
            editors.workload(editor_links_df, tables.WP.empty(spark), plan_links_df)
            .groupBy("plans")
            .count()
            .collect()
        )

    assert shuffled_rows(count_plans) < 20 * links_df.count()
    assert dict(result_rows) == {
        1: 6_250,
        50_000: 25_000,
        75_000: 37_500,
        87_500: 25_000,
        93_750: 6_250,
    }


def test_earliest_stages_shuffles_only_satisfied_prerequisites(spark, shuffled_rows):
    prerequisites_expr = (
        "filter(array(if(id < 6, id - 1, -id)), item -> item != -1) AS needs"
    )
    nodes_df = spark.range(50_000).selectExpr(
        "id", prerequisites_expr, "array(id) AS gives"
    )
    assert 0 < shuffled_rows(lambda: earliest_stages(nodes_df)) < 500


def test_running_counts_shuffle_is_linear_in_period_count(spark, shuffled_rows):
    time_expr = "TIMESTAMP_NTZ '2020-01-01' + make_dt_interval(int(id div 3)) AS time"
    history_df = spark.range(3000).selectExpr("id % 3 AS key", time_expr)
    compute_counts = partial(
        running_counts,
        history_df,
        Timeline(("key",), "time"),
        DAY,
        by=["key"],
        rows=lit(True),
    )
    assert shuffled_rows(lambda: compute_counts().collect()) < 10 * 3000


def test_promotion_shuffles_each_discipline_once_per_version(spark, shuffled_rows):
    staged_df = spark.range(200).selectExpr(
        "id AS fetch_id",
        "id % 100 AS constr_id",
        "TIMESTAMP_NTZ '2023-01-01' + make_dt_interval(int(id div 100)) AS update_ts",
        "if(id % 100 < 2, '[]', to_json(array(named_struct('id', id % 100)))) AS dir_list",
        "to_json(transform(sequence(1, 50), number -> named_struct('id', number))) AS disc_list",
    )
    promoted_df = histories.new_discipline_rows(
        staged_df, tables.DISC.empty(spark), replay_days=True
    )
    result_rows = []
    assert (
        shuffled_rows(lambda: result_rows.extend(promoted_df.collect()))
        < 1.1 * 200 * 50
    )
    expected = {(None, 1): 50} | {(plan_id, plan_id): 50 for plan_id in range(2, 100)}
    assert (
        to_multiset((row.dir_constr_id, row.fetch_id) for row in result_rows)
        == expected
    )


def test_read_after_small_upsert_avoids_full_table_shuffle(
    spark, warehouse, shuffled_rows
):
    table = Table("stg.marks", "id bigint, mark int", key=("id",))
    result_rows = []
    warehouse.replace(table, spark.range(10_000).withColumn("mark", lit(1)))
    warehouse.upsert(table, spark.range(5).withColumn("mark", lit(2)))
    assert (
        shuffled_rows(
            lambda: result_rows.extend(warehouse.read(table).select("mark").collect())
        )
        < 100
    )
    assert to_multiset(result_rows) == {(1,): 9_995, (2,): 5}


def test_external_session_does_not_broadcast_based_on_size_estimates(spark, folders):
    session = spark.newSession()
    session.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    plan = (
        kpis.kpi_approved_plans(session, folders["sample"])
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "Broadcast" not in plan and "RoundRobin" not in plan


def test_newest_applies_window_group_limit_before_shuffle(skewed):
    pre_shuffle_plan = get_executed_plan(newest(skewed, ["key"], ["time"])).partition(
        "Exchange"
    )[2]
    assert "WindowGroupLimit" in pre_shuffle_plan


@pytest.mark.parametrize(
    "query",
    [
        kpis.kpi_discipline_changes,
        kpis.kpi_plans_by_slice,
        study_plans.plan_validity_intervals,
        study_plans.plan_monthly_snapshots,
        study_plans.plan_status_at_content_change,
        disciplines.unmet_prerequisites,
        quality.late_arrival_report,
    ],
    ids=lambda query: query.__name__,
)
def test_no_cross_join_python_udf_or_single_partition(spark, folders, query):
    plan = get_executed_plan(query(spark, folders["sample"]))
    assert not [
        marker
        for marker in ("Cartesian", "NestedLoop", "Python", "SinglePartition")
        if marker in plan
    ]


def test_filters_and_projections_are_pushed_down(spark, folders, with_settings):
    sample_dir = folders["sample"]
    with with_settings({"spark.sql.maxMetadataStringLength": "1000"}):
        assert "EqualTo(plan_id,1000)" in get_executed_plan(
            study_plans.current_plans(spark, sample_dir).where("plan_id = 1000")
        )
        delivery_df = Landing(spark, sample_dir, loaded_from=day(90).date()).usable(
            feeds.PLAN_DETAIL
        )
        assert "GreaterThanOrEqual(load_date,2023-03-31)" in get_executed_plan(
            delivery_df
        )
        assert feeds.DIRECTIONS not in get_executed_plan(
            quality.late_arrival_report(spark, sample_dir)
        )


def test_broadcast_value_does_not_require_package_on_executors(spark):
    def read_without_package(_):
        with mock.patch.dict(
            sys.modules, dict.fromkeys(["curricle", "curricle.operators.trends"])
        ):
            return broadcast_var.value.days

    broadcast_var = broadcast_value(spark, DAY)
    assert spark.sparkContext.parallelize([0], 1).map(
        read_without_package
    ).collect() == [1]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
