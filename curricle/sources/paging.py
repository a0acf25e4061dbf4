"""Fetch paginated listings in parallel. Each page has the form `{count, results}`."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    sqrt,
    when,
)

from curricle.functions.json_fields import Field, integer_field, read_field
from curricle.functions.json_text import object_with_array
from curricle.operators.joins import skew_aware_join
from curricle.operators.nested import explode_json_results, with_column_computed_once
from curricle.operators.timelines import Timeline, with_previous
from curricle.sources.fetch import OK, Client

logger = logging.getLogger(__name__)

PAGE_SIZE = 10
_PAGES_PER_BLOCK = 1000


@dataclass(frozen=True)
class PaginationResult:
    """The latest response for each requested page, with its listing's `last_page` (null if unknown)."""

    replies: DataFrame
    listing: tuple[str, ...]

    def records(self, **fields: Field) -> DataFrame:
        """Return one row per record, with its listing, page number and position on the page."""
        return explode_json_results(self._taken(), "body", "results", **fields)

    def unanswered(self) -> DataFrame:
        """Return the pages that received no valid response."""
        return self.replies.where(col("outcome") != OK)

    def gaps(self) -> DataFrame:
        """Return each listing's missing page ranges, from `first_page` to `last_page` (null if unknown)."""
        first_pages = self.replies.where(col("page") == 1)
        end_sentinels = first_pages.where(col("last_page") > 0).withColumn(
            "page", col("last_page") + 1
        )
        boundaries = self._taken().union(end_sentinels).select(*self.listing, "page")
        lagged = with_previous(boundaries, Timeline(self.listing, "page"), "page")
        gap_start = col("previous.page") + 1
        bounded_gaps = lagged.where(gap_start < col("page")).select(
            *self.listing, gap_start, col("page") - 1
        )
        unbounded_gaps = first_pages.where(isnull("last_page")).select(
            *self.listing, "page", "last_page"
        )
        return bounded_gaps.union(unbounded_gaps).toDF(
            *self.listing, "first_page", "last_page"
        )

    def _taken(self) -> DataFrame:
        return self.replies.where(
            (col("page") <= col("last_page")) & (col("outcome") == OK)
        )


def parse_declared_size(count: Column) -> Column:
    """Return the record count that a listing reports, or null if it is negative."""
    return when(count >= 0, count)


def page_count(record_count: Column, page_size: int) -> Column:
    """Return the number of pages needed for `record_count` records."""
    return ceil(record_count.cast("decimal(19,0)") / page_size).cast("bigint")


def read_pages(
    client: Client,
    listings: DataFrame,
    template: str,
    page_size: int = PAGE_SIZE,
    attempts: int = 1,
) -> PaginationResult:
    """Fetch page 1 of every listing to get its page count, then fetch the remaining pages in parallel.

    Each row of `listings` identifies one listing, and `template` may reference its columns and `{page}`. If any
    pages are missing, their count is logged as a warning.
    """
    shape = object_with_array("results")
    key_columns = listings.columns
    first_pages = client.fetch(
        listings.withColumn("page", lit(1).cast("bigint")), template, shape, attempts
    )
    record_count = parse_declared_size(
        when(col("outcome") == OK, read_field("body", integer_field("count")))
    )
    first_pages = with_column_computed_once(
        first_pages, "last_page", page_count(record_count, page_size)
    )

    multi_page = first_pages.where(col("last_page") > 1).select(
        *key_columns, "last_page"
    )
    available = client.service.answerable
    remaining = (
        _explode_page_numbers(multi_page)
        if available is None
        else skew_aware_join(available, multi_page, key_columns, "inner")
    )
    remaining = remaining.where(col("page").between(2, col("last_page"))).select(
        *multi_page.columns, "page"
    )
    pages = PaginationResult(
        first_pages.unionByName(client.fetch(remaining, template, shape, attempts)),
        tuple(key_columns),
    )

    expected_count = when(col("page") == 1, greatest("last_page", lit(1))).cast(
        "decimal(38, 0)"
    )
    if missing_count := pages.replies.agg(
        F.sum(expected_count) - count_if(col("outcome") == OK)
    ).first()[0]:
        logger.warning(
            "%d pages of %s were not answered; the requests are in %s",
            missing_count,
            template,
            client.folder,
        )
    return pages


def _explode_page_numbers(listings: DataFrame) -> DataFrame:
    """Explode listings into blocks and then into pages, so that a very large listing is spread across tasks."""
    last_page = col("last_page")
    block_start = col("block")
    block_size = greatest(ceil(sqrt(last_page)), lit(_PAGES_PER_BLOCK))
    blocks = listings.withColumn(
        "block", explode(sequence(lit(1), last_page, block_size))
    )
    pages = explode(
        sequence(block_start, least(last_page, block_start + block_size - 1))
    )
    return blocks.repartition(*blocks.columns).withColumn("page", pages)
