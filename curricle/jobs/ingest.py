"""Load landed polls into the staging layer.

Every load is idempotent: reprocessing the same rows writes nothing new. The nightly loads also checkpoint the files
they have consumed, so that reads are incremental, and record each poll's outcome exactly once: stored, unchanged,
late or quarantined. A poll stays pending until its key appears in the work list.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from curricle.jobs.arrivals import new_arrivals, get_run_number
from curricle.jobs.quarantine import quarantine, quarantine_landed
from curricle.operators.history import (
    LATE,
    STORED,
    UNCHANGED,
    classify_changes,
    filter_newer_than_stored,
)
from curricle.operators.joins import KeySet, semi_join, anti_join
from curricle.operators.timelines import Timeline
from curricle.plans import staging, work_lists
from curricle.plans.change_logs import (
    ANNOTATIONS,
    NO_INTEGER_KEY,
    PLAN_CONTENTS,
    PLAN_DETAILS,
    ChangeLog,
    PollBatch,
)
from curricle.session import in_parallel, materialize, once
from curricle.sources import feeds
from curricle.sources.landing import Landing
from curricle.warehouse import Table, Warehouse, tables

Step = Callable[[], object]

QUARANTINED, UNLISTED = "quarantined", "unlisted"

# Maps each target table of the nightly run to its source feed.
NIGHTLY_FEEDS = {
    tables.DIR_DISC: feeds.PLAN_LIST,
    tables.UNIT_DISC: feeds.UNIT,
    tables.OP_DIR: feeds.PLAN_DETAIL,
    tables.DISC_ANNOT: feeds.MARKUP,
}


def run_ingestion(landing: Landing, warehouse: Warehouse) -> None:
    """Run the nightly ingestion: the plan listing and units, then the listed plans' details, then the markup."""
    warehouse.declare(*NIGHTLY_FEEDS)
    loads = Loads(landing, warehouse)
    load_listings = once(
        partial(
            in_parallel, landing.spark, loads.plan_disciplines, loads.unit_disciplines
        )
    )
    load_details = once(partial(loads.plan_details, after=load_listings))
    in_parallel(
        landing.spark,
        load_listings,
        load_details,
        partial(loads.annotations, after=load_details),
    )


def summarize_ingestion(warehouse: Warehouse) -> DataFrame:
    """Return the row count, key count, latest timestamp and quarantined row count for each nightly table."""

    def summarize_table(table: Table, feed: feeds.Feed) -> DataFrame:
        quarantined_df = warehouse.read(tables.quarantine_of(feed)).where(
            col("reason") != NO_INTEGER_KEY
        )
        stored_df = warehouse.read(table).select(*table.key, "update_ts")
        return stored_df.unionByName(
            quarantined_df.select("reason"), allowMissingColumns=True
        ).agg(
            lit(table.name).alias("table_name"),
            count("update_ts").alias("row_count"),
            count_distinct(*table.key).alias("key_count"),
            F.max("update_ts").alias("newest_ts"),
            count("reason").alias("quarantined"),
        )

    return reduce(
        DataFrame.union,
        (summarize_table(table, feed) for table, feed in NIGHTLY_FEEDS.items()),
    )


def get_poll_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return every poll seen by the nightly runs, with its `source`, `outcome` and the `run` that recorded it."""

    def get_feed_outcomes(table: Table, feed: feeds.Feed) -> DataFrame:
        outcomes = warehouse.read(tables.outcomes_table(table))
        polls = outcomes.join(
            warehouse.read(tables.pending_polls_table(feed)).select("fetch_id"),
            "fetch_id",
            "full",
        )
        return polls.fillna({"outcome": UNLISTED}).select(
            lit(feed.name).alias("source"), *outcomes.columns
        )

    return reduce(
        DataFrame.union,
        (get_feed_outcomes(table, feed) for table, feed in NIGHTLY_FEEDS.items()),
    )


def run_mart_feeds(landing: Landing, warehouse: Warehouse, academic_year: str) -> None:
    """Stage the mart-only feeds: the registry, evaluation tools, discipline details and one year's disciplines."""
    loads = Loads(landing, warehouse)
    in_parallel(
        landing.spark,
        loads.plan_descriptions,
        loads.evaluation_tools,
        loads.discipline_details,
        partial(loads.disciplines_by_year, academic_year),
    )


@dataclass(frozen=True)
class Loads:
    """The ten staging loads. Each quarantines the invalid rows of its feed while it runs.

    A load with an `after` dependency parses its polls concurrently, but writes to no table until that step completes.
    """

    landing: Landing
    warehouse: Warehouse

    def plan_disciplines(self) -> None:
        """Add a version to stg.dir_disc whenever a plan's directions or disciplines change."""
        self._extend_history(PLAN_CONTENTS)

    def plan_details(self, listed_only: bool = True, after: Step | None = None) -> None:
        """Add a version to stg.op_dir whenever a plan's status, credit total or directions change."""
        self._extend_history(
            PLAN_DETAILS, work_lists.listed_plans if listed_only else None, after
        )

    def annotations(self, after: Step | None = None) -> None:
        """Add a version to stg.disc_annot whenever a listed code's prerequisites or outcomes change."""
        self._extend_history(ANNOTATIONS, work_lists.listed_codes, after)

    def unit_disciplines(self) -> None:
        """Append new discipline documents to stg.unit_disc, deduplicated by content hash per unit."""
        with new_arrivals(
            self.landing, self.warehouse, feeds.UNIT, tables.UNIT_DISC
        ) as polls:
            if polls is not None:
                _commit_unit_polls(self.warehouse, polls)

    def programs_by_year(self, academic_year: str) -> None:
        """Append new discipline documents to stg.wp_by_year, deduplicated by content hash per plan and year."""
        table, feed = tables.WP_BY_YEAR, feeds.PLAN_YEAR
        plans = materialize(work_lists.get_plans_with_directions(self._listings()))
        with self._rows_due(
            feed, plans, tables.work_list_table(table, academic_year)
        ) as polls:
            documents = staging.extract_year_documents(
                feed.contents(polls), plans, academic_year
            )
            self._store(
                feed, self.warehouse.append_unseen, table, documents, "content_hash"
            )

    def disciplines_by_year(self, academic_year: str) -> None:
        """Append to stg.disc_by_year a numbered snapshot of each listed plan's current disciplines for the year.

        A snapshot may be empty, so it is only committed once its number is recorded in a separate table.
        """
        table = tables.DISC_BY_YEAR
        feed = feeds.PLAN_YEAR
        landing = self.landing.so_far()
        idempotency_key = (
            f"{landing.state(feed)} {academic_year} {self._listing_state()}"
        )
        if self.warehouse.has_loaded(tables.YEAR_SNAPSHOTS, idempotency_key):
            return
        metadata_cols = {
            "academic_year": lit(academic_year),
            "snapshot": lit(self.warehouse.version(table) + 1),
        }
        snapshot_df = staging.build_year_snapshot(
            landing.usable(feed),
            work_lists.listed_plans(self._listings()),
            academic_year,
        )
        self._store(
            feed, self.warehouse.append, table, snapshot_df.withColumns(metadata_cols)
        )
        self.warehouse.append(
            tables.YEAR_SNAPSHOTS,
            landing.spark.range(0, 1, 1, 1).withColumns(metadata_cols),
            idempotency_key,
        )

    def evaluation_tools(self) -> None:
        """Overwrite stg.evaluation_tools with the latest crawl of each listing."""
        tools = staging.evaluation_tools(self.landing.so_far().usable(feeds.TOOL_PAGE))
        self._store(
            feeds.TOOL_PAGE, self.warehouse.replace, tables.EVALUATION_TOOLS, tools
        )

    def discipline_details(self) -> None:
        """Overwrite stg.wp_detail with the latest record for each listed discipline."""
        discipline_ids = work_lists.listed_disciplines(self._listings())
        details = staging.discipline_details(
            self.landing.so_far().usable(feeds.DISCIPLINE), discipline_ids
        )
        self._store(feeds.DISCIPLINE, self.warehouse.replace, tables.WP_DETAIL, details)

    def plan_descriptions(self, registry_id: int | None = None) -> None:
        """Upsert into stg.up_description for all listed plans, or for one registry id, listed or not."""
        table = tables.UP_DESCRIPTION
        feed = feeds.REGISTRY
        ids_df = self._registry_ids(registry_id)
        with self._rows_due(feed, ids_df, tables.work_list_table(table)) as responses:
            records = staging.plan_descriptions(feed.usable(responses), ids_df)
            timeline = Timeline(table.key, "update_ts", ("fetch_id",))
            updates_df = filter_newer_than_stored(
                records, self.warehouse.read(table), timeline
            )
            self._store(feed, self.warehouse.upsert, table, updates_df)

    def plan_blocks(self, registry_ids: Sequence[int] | None = None) -> None:
        """Append to stg.up_isu the full registry records of the listed plans, optionally filtered by registry id."""
        table = tables.UP_ISU
        feed = feeds.REGISTRY
        ids_df = self._registry_ids()
        if registry_ids is not None:
            ids_df = ids_df.where(col("ap_isu_id").isin(*registry_ids))
        with self._rows_due(feed, ids_df, tables.work_list_table(table)) as responses:
            records = staging.plan_blocks(feed.usable(responses), ids_df)
            self._store(feed, self.warehouse.append_unseen, table, records, "fetch_id")

    def replace_plan_blocks(self, registry_id: int) -> None:
        """Replace the stg.up_isu rows for one registry id with its landed responses."""
        records = staging.plan_blocks(
            self.landing.usable(feeds.REGISTRY), self._registry_ids(registry_id)
        )
        self._store(feeds.REGISTRY, self.warehouse.upsert, tables.UP_ISU, records)

    def _extend_history(
        self,
        change_log: ChangeLog,
        work_list: Callable[[DataFrame], DataFrame] | None = None,
        after: Step | None = None,
    ) -> None:
        """Update the history with polls from new files and pending polls whose keys are now listed."""
        warehouse = self.warehouse
        pending_table = tables.pending_polls_table(change_log.feed)

        @once
        def get_keys() -> DataFrame | None:
            if after:
                after()
            return KeySet(work_list(self._listings())).hinted if work_list else None

        with new_arrivals(
            self.landing, warehouse, change_log.feed, change_log.table
        ) as new_polls:
            input_dfs = [] if new_polls is None else [new_polls]
            if (
                warehouse.version(pending_table)
                and not (
                    released_df := _get_released_polls(
                        warehouse, change_log, get_keys()
                    )
                ).isEmpty()
            ):
                input_dfs.append(released_df)
            if input_dfs:
                parse = partial(
                    PollBatch,
                    change_log,
                    reduce(DataFrame.unionByName, input_dfs),
                    reused=True,
                )
                _commit_polls(warehouse, *in_parallel(warehouse.spark, parse, get_keys))
            elif after:
                after()

    @contextmanager
    def _rows_due(
        self, feed: feeds.Feed, keys: DataFrame, previous_keys_table: Table
    ) -> Iterator[DataFrame]:
        """Yield the current delivery's rows, plus earlier rows for any `keys` the previous load did not cover."""
        df = self.landing.rows(feed)
        if self.landing.loaded_from:
            new_keys = KeySet(
                anti_join(
                    keys, self.warehouse.read(previous_keys_table).toDF(*keys.columns)
                )
            )
            if new_keys.count:
                df = df.unionByName(new_keys.cut(self.landing.earlier().rows(feed)))
        yield df
        self.warehouse.replace(previous_keys_table, keys.toDF("key"))

    def _store(self, feed: feeds.Feed, write_fn: Callable, *args: object) -> None:
        """Call a warehouse write method and quarantine the feed's invalid rows in parallel."""
        quarantine_invalid = partial(
            quarantine_landed, self.landing, self.warehouse, feed
        )
        in_parallel(self.landing.spark, partial(write_fn, *args), quarantine_invalid)

    def _listings(self) -> DataFrame:
        """Return the staged plan listing, falling back to the landed one if it has never been staged."""
        if self.warehouse.version(tables.DIR_DISC):
            return self.warehouse.read(tables.DIR_DISC)
        return PLAN_CONTENTS.renamed(self.landing.so_far().usable(feeds.PLAN_LIST))

    def _listing_state(self) -> str:
        return f"listed by {self.warehouse.version(tables.DIR_DISC) or self.landing.so_far().state(feeds.PLAN_LIST)}"

    def _registry_ids(self, registry_id: int | None = None) -> DataFrame:
        if registry_id is None:
            return materialize(work_lists.get_registry_ids(self._listings()))
        return self.landing.spark.range(
            registry_id, registry_id + 1, numPartitions=1
        ).toDF("ap_isu_id")


def _get_released_polls(
    warehouse: Warehouse, change_log: ChangeLog, keys: DataFrame | None
) -> DataFrame:
    """Return the pending polls that are now on the work list and have no outcome from a completed run."""
    pending_df = warehouse.read(tables.pending_polls_table(change_log.feed))
    processed_df = warehouse.read(tables.outcomes_table(change_log.table)).where(
        col("run") < get_run_number(warehouse, change_log.table)
    )
    ready_df = pending_df.select("fetch_id", change_log.landed_key.alias("key"))
    ready_df = (
        ready_df if keys is None else semi_join(ready_df, keys.toDF("key"))
    ).join(processed_df, "fetch_id", "left_anti")
    return KeySet(ready_df.select("fetch_id")).cut(pending_df)


def _commit_polls(
    warehouse: Warehouse, batch: PollBatch, keys: DataFrame | None
) -> None:
    """Classify each new poll and record its outcome before committing the resulting writes.

    Whether a poll is late depends on the history at classification time. A resumed run therefore reuses the
    outcomes recorded under its run number and completes their writes, even if more data has landed since.
    """
    change_log = batch.log
    run_number = get_run_number(warehouse, batch.log.table)
    outcomes_table = tables.outcomes_table(change_log.table)
    outcome_col = col("outcome")
    history_df = warehouse.read(change_log.table)
    outcomes_df = warehouse.read(outcomes_table)
    may_have_late_polls = warehouse.version(outcomes_table) or warehouse.version(
        change_log.table
    )

    @once
    def classify_polls() -> DataFrame:
        polls = batch.observations(keys)
        run_outcomes_df = outcomes_df.where(col("run") == run_number).drop("run")
        # Only a resumed run already has outcomes. Otherwise, limit(0) lets Catalyst eliminate the join.
        resumed_df = polls.join(
            run_outcomes_df.limit(0) if run_outcomes_df.isEmpty() else run_outcomes_df,
            "fetch_id",
        )
        baseline_df = history_df.unionByName(
            resumed_df.where(outcome_col == STORED), allowMissingColumns=True
        )
        classified_df = classify_changes(
            polls.join(outcomes_df, "fetch_id", "left_anti"),
            baseline_df,
            change_log.timeline,
            *change_log.tracked,
        )
        return materialize(classified_df.unionByName(resumed_df))

    def record_outcomes() -> None:
        rejected_df = batch.rejected(with_texts=False).select(
            "fetch_id", lit(QUARANTINED)
        )
        batch_outcomes_df = (
            classify_polls()
            .select("fetch_id", "outcome")
            .union(rejected_df)
            .withColumn("run", lit(run_number))
        )
        warehouse.append_unseen(outcomes_table, batch_outcomes_df, "fetch_id")

    def prepare_write(table: Table, outcome: str) -> Step:
        polls = (
            classify_polls()
            .where(outcome_col == outcome)
            .join(history_df, "fetch_id", "left_anti")
        )
        if outcome == STORED:
            polls = warehouse.numbered(table, polls)
        else:
            polls = polls.join(warehouse.read(table), "fetch_id", "left_anti")
        return warehouse.prepare_append(
            table, batch.with_texts(polls, few=outcome == LATE)
        )

    writes = (
        [partial(prepare_write, tables.late_rows_table(change_log.table), LATE)]
        if may_have_late_polls
        else []
    )
    writes.append(partial(prepare_write, change_log.table, STORED))
    steps = [
        record_outcomes,
        lambda: quarantine(
            warehouse, tables.quarantine_of(change_log.feed), batch.rejected()
        ),
    ]
    if keys is not None:
        steps.append(
            lambda: warehouse.append_unseen(
                tables.pending_polls_table(change_log.feed),
                batch.unlisted(keys),
                "fetch_id",
            )
        )
    for commit in in_parallel(warehouse.spark, *writes, *steps)[: len(writes)]:
        commit()


def _commit_unit_polls(warehouse: Warehouse, polls: DataFrame) -> None:
    """Write unit documents and quarantined rows, then record each poll's outcome.

    Both writes are idempotent and independent of timing, so the outcomes can be derived from their target tables.
    """
    table = tables.UNIT_DISC
    feed = feeds.UNIT
    quarantine_table = tables.quarantine_of(feeds.UNIT)
    in_parallel(
        warehouse.spark,
        lambda: warehouse.append_unseen(
            table, staging.unit_documents(feed.contents(polls)), "content_hash"
        ),
        lambda: quarantine(warehouse, quarantine_table, feed.screen(polls)),
    )
    stored_df = (
        warehouse.read(table)
        .select("fetch_id", lit(STORED).alias("outcome"))
        .distinct()
    )
    written_df = stored_df.union(
        warehouse.read(quarantine_table).select("fetch_id", lit(QUARANTINED))
    )
    outcomes_df = (
        polls.select("fetch_id")
        .distinct()
        .join(written_df, "fetch_id", "left")
        .fillna({"outcome": UNCHANGED})
    )
    run_outcomes_df = outcomes_df.withColumn(
        "run", lit(get_run_number(warehouse, table))
    )
    warehouse.append_unseen(tables.outcomes_table(table), run_outcomes_df, "fetch_id")
