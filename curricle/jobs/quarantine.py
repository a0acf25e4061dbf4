"""Quarantine invalid rows so that they are retained without failing a load."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from curricle.jobs.arrivals import new_arrivals
from curricle.session import in_parallel
from curricle.sources import feeds
from curricle.sources.landing import Landing
from curricle.warehouse import Table, Warehouse, tables


def quarantine(warehouse: Warehouse, table: Table, validated_df: DataFrame) -> None:
    """Append the rows that have a rejection `reason`, including their raw text and skipping duplicates."""
    warehouse.append_unseen(
        table, validated_df.where(isnotnull("reason")).distinct(), "fetch_id"
    )


def quarantine_landed(landing: Landing, warehouse: Warehouse, feed: feeds.Feed) -> None:
    """Validate a feed's unprocessed files and quarantine the invalid rows."""
    table = tables.quarantine_of(feed)
    with new_arrivals(landing, warehouse, feed, table) as df:
        if df is not None:
            quarantine(warehouse, table, feed.screen(df))


def quarantine_all(landing: Landing, warehouse: Warehouse) -> None:
    """Validate all eight feeds in parallel and quarantine their invalid rows."""
    in_parallel(
        landing.spark,
        *(
            partial(quarantine_landed, landing, warehouse, feed)
            for feed in feeds.ALL_FEEDS
        )
    )
