"""Run a function on each micro-batch of a feed, storing the stream's checkpoints in the warehouse."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from curricle.jobs.quarantine import quarantine
from curricle.session import in_parallel
from curricle.sources.feeds import Feed
from curricle.sources.landing import Landing
from curricle.warehouse import Table, Warehouse, tables


def live_quarantine_table(feed: Feed) -> Table:
    """Return the feed's streaming quarantine table. Tables are single-writer, so nightly runs use a separate one."""
    return tables.quarantine_of(feed, "live_quarantine")


@dataclass(frozen=True)
class Follower:
    """Starts streaming queries with shared source, sink and trigger settings.

    Without an `interval` such as '5 minutes', a stream processes all available files and stops. On restart, it
    resumes with the files that have landed since.
    """

    landing: Landing
    warehouse: Warehouse
    files_per_batch: int | None = None
    interval: str | None = None

    def source(self, feed: Feed) -> DataFrame:
        return self.landing.stream(feed, self.files_per_batch)

    def start(
        self,
        name: str,
        stream: DataFrame,
        process_batch: Callable[[DataFrame], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a stream. Spark can replay the last batch after a restart, so `process_batch` must be idempotent."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream.writeStream.outputMode(output_mode)
            .option("checkpointLocation", f"{self.warehouse.root}/_progress/{name}")
            .trigger(**trigger)
            .foreachBatch(lambda batch, _: process_batch(batch))
            .start()
        )

    def follow(
        self,
        name: str,
        feed: Feed,
        process_batch: Callable[[Warehouse, DataFrame], None],
    ) -> StreamingQuery:
        """Run `process_batch` on each micro-batch of the feed, and quarantine its invalid rows in parallel."""

        def process_and_quarantine(batch: DataFrame) -> None:
            quarantine_invalid = partial(
                quarantine,
                self.warehouse,
                live_quarantine_table(feed),
                feed.screen(batch),
            )
            in_parallel(
                batch.sparkSession,
                partial(process_batch, self.warehouse, batch),
                quarantine_invalid,
            )

        return self.start(name, self.source(feed), process_and_quarantine)
