"""Schemas and row validation rules for the eight landed feeds."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from curricle.functions.json_text import (
    JSON_OBJECT,
    ARRAY_OF_OBJECTS,
    NOT_JSON,
    JsonShape,
    object_with_array,
)
from curricle.operators.nested import validate_json
from curricle.operators.ranking import earliest_per_key

HTTP_OK = 200
HTTP_ERROR = "http_error"
MISSING_ID = "missing_id"

# Every landed row starts with these columns. Rows with the same `fetch_id` are duplicates; `load_date` is the
# arrival date, which can be weeks after `fetched_at`.
METADATA_COLUMNS = ("fetch_id", "fetched_at", "load_date")
POLL_ORDER = ("fetched_at", "fetch_id")


@dataclass(frozen=True)
class Feed:
    """A landed table. Polls have an entity key in `id_column`; raw responses have a status and a body instead."""

    name: str
    columns: str
    json_columns: tuple[str, ...] = ("body",)
    shape: JsonShape = ARRAY_OF_OBJECTS
    id_column: str | None = None

    @property
    def schema(self) -> str:
        return (
            f"fetch_id bigint, fetched_at timestamp_ntz, load_date date, {self.columns}"
        )

    def screen(self, rows: DataFrame) -> DataFrame:
        """Validate rows and add a rejection `reason` column, which is null for valid rows."""
        return self.with_reason(validate_json(rows, self.json_columns, self.shape))

    def usable(self, rows: DataFrame) -> DataFrame:
        return self.screen(rows).where("reason IS NULL").drop("reason")

    def contents(self, rows: DataFrame) -> DataFrame:
        """Return the earliest row for each distinct valid payload, deduplicating before any JSON is parsed."""
        return self.usable(
            earliest_per_key(
                rows,
                [column for column in rows.columns if column not in METADATA_COLUMNS],
                POLL_ORDER,
            )
        )

    def with_reason(self, rows: DataFrame) -> DataFrame:
        """Add the rejection `reason` to rows that already have a JSON validation `fault` column, then drop `fault`."""
        reason = (
            expr(f"if({self.id_column} IS NULL, '{MISSING_ID}', fault)")
            if self.id_column
            else response_error_reason()
        )
        return rows.withColumn("reason", reason).drop("fault")


def response_error_reason() -> Column:
    """Derive the error reason from `http_status`, `body` and `fault`, or null for a successful response."""
    return expr(f"""CASE
        WHEN NOT http_status <=> {HTTP_OK} THEN '{HTTP_ERROR}'
        WHEN body IS NULL THEN '{NOT_JSON}'
        ELSE fault
    END""")


DIRECTIONS = "academic_plan_in_field_of_study"
DISCIPLINES = "wp_in_academic_plan"

PLAN_LIST = Feed(
    "plan_list_polls",
    f"plan_id bigint, {DIRECTIONS} string, {DISCIPLINES} string",
    json_columns=(DIRECTIONS, DISCIPLINES),
    id_column="plan_id",
)
PLAN_DETAIL = Feed(
    "plan_detail_polls",
    f"plan_id bigint, ap_isu_id bigint, on_check string, laboriousness int, {DIRECTIONS} string",
    json_columns=(DIRECTIONS,),
    id_column="plan_id",
)
UNIT = Feed(
    "unit_polls",
    "unit_id bigint, title string, work_programs string",
    json_columns=("work_programs",),
    id_column="unit_id",
)
MARKUP = Feed(
    "markup_polls",
    "wp_id bigint, title string, discipline_code string, prerequisites string, outcomes string",
    json_columns=("prerequisites", "outcomes"),
    id_column="wp_id",
)
PLAN_YEAR = Feed(
    "plan_year_polls",
    "plan_id bigint, academic_year string, ap_isu_id bigint, title string, work_programs string",
    json_columns=("work_programs",),
    id_column="plan_id",
)
DISCIPLINE = Feed(
    "discipline_responses",
    "wp_id bigint, http_status int, body string",
    shape=JSON_OBJECT,
)
REGISTRY = Feed(
    "registry_responses",
    "ap_isu_id bigint, http_status int, body string",
    shape=object_with_array("result"),
)
TOOL_PAGE = Feed(
    "tool_pages",
    "feed_id bigint, run_date date, page int, http_status int, body string",
    shape=object_with_array("results"),
)

ALL_FEEDS = (
    PLAN_LIST,
    PLAN_DETAIL,
    UNIT,
    MARKUP,
    PLAN_YEAR,
    DISCIPLINE,
    REGISTRY,
    TOOL_PAGE,
)

# Page ranges missing from a plan listing crawl. Landed like a feed, but not returned by any service.
LISTING_GAPS = Feed(
    "plan_list_gaps", "first_page bigint, last_page bigint", json_columns=()
)
