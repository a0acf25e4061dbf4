"""A live table of hourly health metrics for the discipline service."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, when
from pyspark.sql.streaming import StreamingQuery

from curricle.functions.scalars import hour_start, moment, ratio
from curricle.operators.joins import semi_join
from curricle.session import materialize
from curricle.sources import feeds
from curricle.streaming.follower import Follower
from curricle.warehouse import Table, Warehouse

_OUTCOMES = ("usable", "bad_body", "http_errors", "no_reply")

# Duplicates can arrive arbitrarily late, so requests are stored in a table rather than in streaming state.
REQUESTS = Table(
    "live.requests", "fetch_id bigint, hour_start timestamp_ntz, outcome string"
)
FETCH_HEALTH = Table(
    "live.fetch_health",
    "hour_start timestamp_ntz, requests bigint, usable bigint, bad_body bigint, http_errors bigint, "
    "no_reply bigint, failure_ratio double",
    key=("hour_start",),
)


def follow_fetch_health(runner: Follower) -> StreamingQuery:
    """Start a stream that maintains `FETCH_HEALTH`, counting each request once in the hour it was made."""
    outcome = (
        when(isnull("http_status"), "no_reply")
        .when(col("http_status") != feeds.HTTP_OK, "http_errors")
        .when(isnull("reason"), "usable")
        .otherwise("bad_body")
    )
    requests = feeds.DISCIPLINE.screen(runner.source(feeds.DISCIPLINE)).select(
        "fetch_id",
        hour_start("fetched_at").alias("hour_start"),
        outcome.alias("outcome"),
    )
    return runner.start(
        "fetch_health", requests, partial(recount_hours, runner.warehouse)
    )


def recount_hours(warehouse: Warehouse, batch: DataFrame) -> None:
    """Store the batch's requests and recompute the metrics for the affected hours."""
    batch = materialize(batch.distinct())
    earliest = batch.agg(F.min("hour_start")).first()[0]
    if earliest is None:
        return
    warehouse.append(REQUESTS, batch)
    # Filter on a literal so that Parquet predicate pushdown can skip older loads.
    recent = warehouse.read(REQUESTS).where(col("hour_start") >= moment(earliest))
    outcome_counts = (
        count_if(col("outcome") == name).alias(name) for name in _OUTCOMES
    )
    counts = (
        recent.distinct()
        .groupBy("hour_start")
        .agg(count("*").alias("requests"), *outcome_counts)
    )
    affected_hours = semi_join(counts, batch.select("hour_start"))
    failures = col("requests") - col("usable")
    warehouse.upsert(
        FETCH_HEALTH,
        affected_hours.withColumn("failure_ratio", ratio(failures, "requests")),
    )
