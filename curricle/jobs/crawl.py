"""Poll the curriculum service and the registry, and append their responses to the landing zone."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, to_date

from curricle.functions.json_fields import Field, document, integer_field, text
from curricle.functions.json_text import JSON_OBJECT, ARRAY_OF_OBJECTS, JsonShape
from curricle.functions.scalars import moment
from curricle.operators.nested import with_fields
from curricle.plans import work_lists
from curricle.plans.change_logs import PLAN_CONTENTS
from curricle.session import materialize, materialize_as_parquet
from curricle.sources import feeds
from curricle.sources.fetch import OK, Client
from curricle.sources.json_arrays import explode_json_array
from curricle.sources.landing import Landing
from curricle.sources.paging import PAGE_SIZE, read_pages

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Paths:
    """Endpoint path templates. Each inline comment lists the placeholders that path supports."""

    plan_listing: str  # page
    units: str
    tools: str  # feed_id, page
    plan_detail: str  # plan_id
    plan_year: str  # plan_id, academic_year
    markup: str  # discipline_code
    discipline: str  # wp_id
    registry_plan: str  # ap_isu_id


@dataclass(frozen=True)
class Crawler:
    """A single crawl of both services. Feeds are polled sequentially to respect the clients' concurrency limits."""

    landing: Landing
    curriculum: Client
    registry: Client
    paths: Paths
    academic_years: Sequence[str]
    tool_feeds: Sequence[int] = (1,)
    page_size: int = PAGE_SIZE
    attempts: int = 3

    def run(self) -> None:
        """Poll the listings, then every plan, discipline and registry id referenced by the plan listing."""
        listings = self.poll_plan_listing()
        self.poll_units()
        self._tools()
        self._plans(work_lists.listed_plans(listings))
        self._disciplines(listings)
        self._registry(work_lists.get_registry_ids(listings))

    def poll_plan_listing(self) -> DataFrame:
        """Land the plan listing and return the plans to fetch details for.

        If pages are missing, also land their ranges and fall back to every plan that has ever been listed.
        """
        listing = self._rows("listing", [1])
        pages = read_pages(
            self.curriculum,
            listing,
            self.paths.plan_listing,
            self.page_size,
            self.attempts,
        )
        fields = {"plan_id": integer_field("id"), **_json_fields(feeds.PLAN_LIST)}
        plans = materialize(pages.records(**fields).select(*feeds.POLL_ORDER, *fields))
        gaps = materialize(pages.gaps())
        is_complete = gaps.isEmpty()
        if not is_complete:
            self._land(
                feeds.LISTING_GAPS,
                gaps.withColumn("fetched_at", moment(self.curriculum.loaded_at)),
            )
        self._land(feeds.PLAN_LIST, plans)
        plans_to_poll = (
            plans
            if is_complete
            else materialize_as_parquet(
                self.landing.so_far().newest(feeds.PLAN_LIST, "plan_id"), "plans"
            )
        )
        return PLAN_CONTENTS.renamed(plans_to_poll)

    def poll_units(self) -> None:
        """Land all units. The response is a single array, so explode and rebalance it before parsing each unit."""
        response = self._fetch(
            self.curriculum,
            self._rows("listing", [1]),
            self.paths.units,
            ARRAY_OF_OBJECTS,
        )
        fields = {
            "unit_id": integer_field("id"),
            "title": text("title"),
            **_json_fields(feeds.UNIT),
        }
        units = explode_json_array(
            response.where(col("outcome") == OK).select("fetched_at", "body"), "body"
        )
        self._land(feeds.UNIT, with_fields(units.hint("rebalance"), "body", **fields))

    def _tools(self) -> None:
        feed_ids = self._rows("feed_id", self.tool_feeds)
        pages = read_pages(
            self.curriculum, feed_ids, self.paths.tools, self.page_size, self.attempts
        )
        self._land(
            feeds.TOOL_PAGE, pages.replies.withColumn("run_date", to_date("loaded_at"))
        )

    def _plans(self, plans: DataFrame) -> None:
        state_fields = {
            "on_check": text("on_check"),
            "laboriousness": integer_field("laboriousness", "int"),
        }
        self._poll(
            feeds.PLAN_DETAIL,
            plans,
            self.paths.plan_detail,
            ap_isu_id=integer_field("ap_isu_id"),
            **state_fields,
        )
        plan_years = plans.withColumn(
            "academic_year",
            explode(lit(list(self.academic_years)).cast("array<string>")),
        )
        self._poll(
            feeds.PLAN_YEAR,
            plan_years,
            self.paths.plan_year,
            ap_isu_id=integer_field("ap_isu_id"),
            title=text("title"),
        )

    def _disciplines(self, listings: DataFrame) -> None:
        fields = {
            "wp_id": integer_field("id"),
            "title": text("title"),
            "discipline_code": text("discipline_code"),
        }
        self._poll(
            feeds.MARKUP, work_lists.listed_codes(listings), self.paths.markup, **fields
        )
        disciplines = work_lists.listed_disciplines(listings)
        self._land(
            feeds.DISCIPLINE,
            self._fetch(
                self.curriculum, disciplines, self.paths.discipline, JSON_OBJECT
            ),
        )

    def _registry(self, registry_ids: DataFrame) -> None:
        responses = self._fetch(
            self.registry, registry_ids, self.paths.registry_plan, feeds.REGISTRY.shape
        )
        self._land(feeds.REGISTRY, responses)

    def _poll(
        self, feed: feeds.Feed, keys: DataFrame, path_template: str, **fields: Field
    ) -> None:
        """Land the fields of successful responses. Failed responses are kept only in the client's directory."""
        responses = self._fetch(
            self.curriculum, keys, path_template, JSON_OBJECT
        ).where(col("outcome") == OK)
        self._land(feed, with_fields(responses, "body", **fields, **_json_fields(feed)))

    def _fetch(
        self, client: Client, keys: DataFrame, path_template: str, shape: JsonShape
    ) -> DataFrame:
        responses = client.fetch(
            keys, path_template, shape, self.attempts, final_statuses={404: "not_found"}
        )
        if failures := responses.where(col("outcome") != OK).count():
            logger.warning(
                "%d requests for %s failed; their replies are in %s",
                failures,
                path_template,
                client.folder,
            )
        return responses

    def _land(self, feed: feeds.Feed, rows: DataFrame) -> None:
        self.landing.append(feed, rows, self.curriculum.loaded_at.date())

    def _rows(self, column: str, values: Sequence[int]) -> DataFrame:
        return self.landing.spark.range(1).select(
            explode(lit(list(values)).cast("array<bigint>")).alias(column)
        )


def _json_fields(feed: feeds.Feed) -> dict[str, Field]:
    return {column: document(column) for column in feed.json_columns}
