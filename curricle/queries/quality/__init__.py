"""Data quality checks on the landed data."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from curricle.jobs.quarantine import quarantine_all
from curricle.plans import quality
from curricle.plans.change_logs import PLAN_CONTENTS
from curricle.sources import feeds
from curricle.sources.landing import Landing
from curricle.sources.paging import PAGE_SIZE
from curricle.warehouse import Warehouse, tables


def quarantine_bad_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid rows from all eight feeds and return them with their rejection reasons."""
    warehouse = Warehouse.scratch(spark)
    quarantine_all(Landing(spark, folder), warehouse)
    rejected = (
        warehouse.read(tables.quarantine_of(feed)).select(
            lit(feed.name).alias("source"), "fetch_id", "fetched_at", "reason"
        )
        for feed in feeds.ALL_FEEDS
    )
    return reduce(DataFrame.union, rejected)


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find directions, units and editors with conflicting values for the same key."""
    landing = Landing(spark, folder)
    return quality.find_conflicting_keys(
        landing.contents(feeds.PLAN_LIST), landing.contents(feeds.UNIT)
    )


def check_text_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Find unit titles and editor details that exceed the dashboard database's length limits."""
    return quality.overlong_texts(Landing(spark, folder).contents(feeds.UNIT))


def check_integer_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Find codes, IDs and years that cannot be parsed as integers."""
    landing = Landing(spark, folder)
    return quality.find_invalid_integers(
        landing.usable(feeds.PLAN_LIST), landing.usable(feeds.REGISTRY)
    )


def check_orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Find plans, disciplines, codes and tools referenced in one feed but missing from another."""
    source_feeds = (
        feeds.PLAN_LIST,
        feeds.PLAN_DETAIL,
        feeds.UNIT,
        feeds.MARKUP,
        feeds.TOOL_PAGE,
    )
    return quality.find_orphan_ids(*map(Landing(spark, folder).contents, source_feeds))


def check_crawl_completeness(
    spark: SparkSession, folder: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Check whether each crawl of a tool listing fetched the declared number of pages and tools."""
    landing = Landing(spark, folder)
    latest_pages = landing.newest(feeds.TOOL_PAGE, *quality.CRAWL_KEYS, "page")
    return quality.crawl_completeness(
        landing.rows(feeds.TOOL_PAGE), latest_pages, page_size
    )


def payload_key_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report schema drift: the keys and types in discipline responses, and when each was first and last seen."""
    return quality.profile_schema_drift(Landing(spark, folder).usable(feeds.DISCIPLINE))


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate, late and out-of-order plan polls per load date."""
    return quality.count_late_arrivals(Landing(spark, folder).rows(feeds.PLAN_DETAIL))


def vanished_plans(
    spark: SparkSession, folder: str, threshold_days: int = 30
) -> DataFrame:
    """Find plans that the services no longer return, since the history tables do not record deletions."""
    landing = Landing(spark, folder)
    return quality.vanished_plans(
        landing.usable(feeds.PLAN_LIST),
        landing.usable(feeds.PLAN_DETAIL),
        threshold_days,
    )


def cosmetic_change_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count polls per plan with formatting-only JSON changes, which a raw text comparison would have stored."""
    return quality.count_cosmetic_changes(
        PLAN_CONTENTS.batch(Landing(spark, folder)).observations()
    )
