"""Queries that run the API client offline by replaying landed responses instead of calling the live services."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, when

from curricle.functions.json_fields import elements, integer_field, read_field, text
from curricle.plans import work_lists
from curricle.plans.preview import Preview
from curricle.plans.quality import CRAWL_KEYS
from curricle.session import new_scratch_path
from curricle.sources import feeds
from curricle.sources.fetch import OK, Client
from curricle.sources.landing import Landing
from curricle.sources.paging import read_pages
from curricle.sources.services import Service, replay_in_order, replay_latest


def paged_source_read(spark: SparkSession, folder: str) -> DataFrame:
    """Replay each recorded tool listing crawl, using the total on page 1 to fetch the remaining pages."""
    landing = Landing(spark, folder)
    service = replay_latest(landing.usable(feeds.TOOL_PAGE), [*CRAWL_KEYS, "page"])
    listings = landing.rows(feeds.TOOL_PAGE).select(*CRAWL_KEYS)
    pages = read_pages(
        _client(spark, service), listings, "tools/{feed_id}/{run_date}?page={page}"
    )
    fields = {
        "id": integer_field("id"),
        "type": text("type"),
        "wp_id": integer_field("wp_id"),
    }
    return pages.records(**fields).select(
        *CRAWL_KEYS, col("page").cast("int"), "position", *fields
    )


def keyed_fetch_disciplines(
    spark: SparkSession, folder: str, max_attempts: int = 3
) -> DataFrame:
    """Return the fetch outcome for each listed discipline, replaying recorded responses in order across attempts."""
    landing = Landing(spark, folder)
    service = replay_in_order(landing.rows(feeds.DISCIPLINE), ["wp_id"], max_attempts)
    responses = _client(spark, service).fetch(
        work_lists.listed_disciplines(Preview(landing).listings),
        "disciplines/{wp_id}",
        feeds.DISCIPLINE.shape,
        max_attempts,
        final_statuses={404: "not_found"},
    )
    title = when(col("outcome") == OK, read_field("body", text("title")))
    return responses.select(
        "wp_id", "attempts", "outcome", "fetch_id", title.alias("title")
    )


def batched_fetch_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Return the registry fetch outcome for each listed plan, reauthenticating for every batch of 100."""
    landing = Landing(spark, folder)
    service = replay_latest(landing.rows(feeds.REGISTRY), ["ap_isu_id"])
    responses = _client(spark, service).fetch(
        work_lists.get_registry_ids(Preview(landing).listings),
        "plans/{ap_isu_id}",
        feeds.REGISTRY.shape,
        final_statuses={401: "unauthorized"},
    )
    record_count = when(
        col("outcome") == OK, array_size(read_field("body", elements("result")))
    )
    return responses.select(
        "ap_isu_id", "outcome", record_count.alias("records"), "batch"
    )


def _client(spark: SparkSession, service: Service) -> Client:
    return Client(
        service,
        new_scratch_path(spark, "replies"),
        max_in_flight=spark.sparkContext.defaultParallelism,
    )
