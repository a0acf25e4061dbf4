"""Tests that streaming output is independent of arrival order, micro-batch boundaries and restarts."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from curricle.functions.scalars import moment
from curricle.queries import streams
from curricle.sources import feeds
from curricle.streaming import disciplines, study_plans
from curricle.streaming.follower import Follower, live_quarantine_table
from curricle.warehouse import Warehouse
from tests.support import (
    to_multiset,
    day,
    make_df,
    write_feed_file,
    make_poll,
    run_statement,
    values,
)

FEED_BY_STREAM = {
    streams.stream_plan_changes: feeds.PLAN_DETAIL,
    streams.stream_unit_disciplines: feeds.UNIT,
    streams.stream_current_disciplines: feeds.PLAN_LIST,
    streams.stream_plan_kpis: feeds.PLAN_DETAIL,
    streams.stream_fetch_health: feeds.DISCIPLINE,
}
STREAMS_WITH_QUARANTINE = (
    streams.stream_plan_changes,
    streams.stream_unit_disciplines,
    streams.stream_current_disciplines,
)


class FailsAfterWriting(Warehouse):
    """Warehouse that crashes a stream after a table write, before the micro-batch is committed."""

    def _publish(self, *args):
        super()._publish(*args)
        raise RuntimeError("power cut")


@pytest.mark.parametrize("query", FEED_BY_STREAM, ids=lambda query: query.__name__)
def test_stream_recovers_from_crash_with_out_of_order_files(
    spark, folders, landing, warehouse, query
):
    feed = FEED_BY_STREAM[query]
    files = sorted(Path(folders["odd"], f"{feed.name}.parquet").iterdir())
    for index, file in enumerate([*files, files[0]]):
        shutil.copy(file, Path(landing.path(feed), f"arrival-{index}.parquet"))
        if index == 1:
            with pytest.raises(Exception, match="power cut"):
                query(spark, landing.folder, FailsAfterWriting(spark, warehouse.root))
        result_df = query(spark, landing.folder, warehouse)
    assert to_multiset(result_df) == to_multiset(
        run_statement(folders["odd"], query.__name__)
    )

    if query in STREAMS_WITH_QUARANTINE:
        invalid_rows = run_statement(
            folders["odd"], "quarantine_bad_payloads", "source, fetch_id, reason"
        )
        quarantined_rows = to_multiset(
            warehouse.read(live_quarantine_table(feed)), "fetch_id", "reason"
        )
        assert quarantined_rows == to_multiset(
            row[1:] for row in invalid_rows if row[0] == feed.name
        )


def test_late_polls_restore_deduplicated_version_and_remove_redundant_version(
    landing, warehouse
):
    for batch in ([(1, "A"), (3, "A"), (6, "C")], [(2, "B")], [(5, "C")]):
        write_feed_file(
            landing.folder,
            feeds.PLAN_DETAIL,
            [
                make_poll(day(day_number), 1, 7, status, 240, [])
                for day_number, status in batch
            ],
        )
    stream = study_plans.follow_plan_changes(
        Follower(landing, warehouse, files_per_batch=1)
    )
    stream.awaitTermination()
    assert stream.lastProgress.batchId == 3
    assert values(warehouse.read(study_plans.PLAN_VERSIONS), "update_ts") == [
        day(1),
        day(2),
        day(3),
        day(5),
    ]


@pytest.mark.parametrize(
    ("apply", "feed", "stored"),
    [
        (study_plans.recount_plans, feeds.PLAN_DETAIL, [study_plans.RATED_PLANS]),
        (
            study_plans.revise_plan_versions,
            feeds.PLAN_DETAIL,
            [study_plans.PLAN_POLLS, study_plans.PLAN_VERSIONS],
        ),
        (
            disciplines.update_current_disciplines,
            feeds.PLAN_LIST,
            [disciplines.CURRENT_DISCIPLINES],
        ),
        (disciplines.store_unseen_documents, feeds.UNIT, [disciplines.UNIT_DOCUMENTS]),
    ],
    ids=["plan_kpis", "plan_changes", "current_disciplines", "unit_disciplines"],
)
def test_small_batch_shuffles_few_rows_regardless_of_table_size(
    spark, warehouse, shuffled_rows, apply, feed, stored
):
    defaults_by_type = {"bigint": col("id"), "timestamp_ntz": moment(day(2))}
    for table in stored:
        columns = [
            defaults_by_type.get(dtype, lit(None).cast(dtype)).alias(name)
            for name, dtype in table.empty(spark).dtypes
        ]
        warehouse.append(table, spark.range(1_000_000).select(*columns))
        if table.key:
            warehouse.upsert(table, spark.range(100_000).select(*columns))
    payload_by_feed = {
        feeds.PLAN_DETAIL: (7, "verified", 240, []),
        feeds.PLAN_LIST: ([], [{"id": 5}]),
        feeds.UNIT: ("", [{}]),
    }
    batch_df = make_df(
        spark,
        feed.schema,
        [make_poll(day(1 + key % 3), key, *payload_by_feed[feed]) for key in range(10)],
    )
    assert 0 < shuffled_rows(lambda: apply(warehouse, batch_df)) < 1000


def test_streaming_tables_are_isolated_from_nightly_batch_tables(
    spark, folders, warehouse
):
    streams.stream_unit_disciplines(spark, folders["odd"], warehouse)
    assert {path.name for path in Path(warehouse.root).iterdir()} == {
        "_progress",
        "live",
        "live_quarantine",
    }
