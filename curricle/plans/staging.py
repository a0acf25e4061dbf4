"""Staging tables without change history: insert-only documents, snapshots and reloaded records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, json_array_length

from curricle.functions.json_fields import (
    Field,
    document,
    integer_field,
    read_field,
    text,
)
from curricle.functions.scalars import digest
from curricle.operators.joins import semi_join
from curricle.operators.nested import (
    explode_json_documents,
    explode_json_results,
    with_column_computed_once,
    with_fields,
)
from curricle.operators.ranking import newest, earliest_per_key
from curricle.sources.feeds import POLL_ORDER

TOOL_FIELDS = {
    "id": integer_field("id"),
    "type": text("type"),
    "name": text("name"),
    "wp_id": integer_field("wp_id"),
}
_REGISTRY_TEXT_FIELDS = (
    "direction_code",
    "edu_program_id",
    "edu_program_name",
    "faculty_name",
    "training_period",
    "selection_year",
)
_DISCIPLINE_TEXT_FIELDS = (
    "discipline_code",
    "title",
    "description",
    "expertise_status",
)
DISCIPLINE_ARRAY_FIELDS = (
    "prerequisites",
    "discipline_sections",
    "bibliographic_reference",
    "outcomes",
    "certification_evaluation_tools",
)


def unit_documents(usable_polls: DataFrame) -> DataFrame:
    """Deduplicate each unit's discipline documents, keeping the earliest occurrence."""
    return _deduplicate_documents(usable_polls, ["unit_id"]).withColumnsRenamed(
        {
            "unit_id": "faculty_id",
            "title": "faculty_title",
            "work_programs": "disc_list",
        }
    )


def extract_year_documents(
    usable_polls: DataFrame, plans: DataFrame, academic_year: str
) -> DataFrame:
    """Deduplicate the given plans' discipline documents for an academic year, keeping the earliest occurrence."""
    year_polls = usable_polls.where(col("academic_year") == academic_year)
    return _deduplicate_documents(
        semi_join(year_polls, plans), ["plan_id", "ap_isu_id", "title", "academic_year"]
    )


def build_year_snapshot(
    usable_polls: DataFrame, plans: DataFrame, academic_year: str
) -> DataFrame:
    """Return one row per discipline in each plan's latest poll for an academic year, including duplicates."""
    latest = newest(
        usable_polls.where(col("academic_year") == academic_year),
        ["plan_id"],
        POLL_ORDER,
    )
    return _with_discipline_id(
        _explode_work_programs(semi_join(latest, plans)).drop("canonical")
    )


def evaluation_tools(usable_pages: DataFrame) -> DataFrame:
    """Return the tools from each listing's latest crawl, deduplicated by id to the last record read."""
    latest_crawls = usable_pages.groupBy("feed_id").agg(
        F.max("run_date").alias("run_date")
    )
    tools = explode_json_results(
        semi_join(usable_pages, latest_crawls), "body", "results", **TOOL_FIELDS
    )
    return newest(
        tools.where(isnotnull("id")), ["id"], ["page", *POLL_ORDER, "position"]
    ).select(*TOOL_FIELDS)


def plan_descriptions(
    usable_responses: DataFrame, registry_ids: DataFrame
) -> DataFrame:
    """Return the latest record per id from the responses for `registry_ids`, omitting the large discipline blocks."""
    records = _parse_registry_records(semi_join(usable_responses, registry_ids)).where(
        isnotnull("id")
    )
    return newest(records, ["id"], ["update_ts", "fetch_id", "position"])


def plan_blocks(usable_responses: DataFrame, registry_ids: DataFrame) -> DataFrame:
    """Return every record from the responses for `registry_ids`, with its discipline blocks as JSON."""
    responses = semi_join(usable_responses.distinct(), registry_ids)
    records = _parse_registry_records(
        responses, disciplines_blocks=document("disciplines_blocks")
    )
    return records.withColumn("block_count", json_array_length("disciplines_blocks"))


def discipline_details(
    usable_responses: DataFrame, disciplines: DataFrame
) -> DataFrame:
    """Return the latest record for each of the given disciplines, with nested values as JSON."""
    latest = semi_join(newest(usable_responses, ["wp_id"], POLL_ORDER), disciplines)
    fields = {key: text(key) for key in _DISCIPLINE_TEXT_FIELDS}
    fields |= {
        key: document(key) for key in ("structural_unit", *DISCIPLINE_ARRAY_FIELDS)
    }
    return with_fields(latest, "body", **fields).select(
        col("wp_id").alias("id"), *fields, col("fetched_at").alias("update_ts")
    )


def _parse_registry_records(responses: DataFrame, **extra_fields: Field) -> DataFrame:
    fields = {
        "id": integer_field("id"),
        **{key: text(key) for key in _REGISTRY_TEXT_FIELDS},
        **extra_fields,
    }
    return explode_json_results(responses, "body", "result", **fields).select(
        "fetch_id",
        "position",
        "ap_isu_id",
        *fields,
        col("fetched_at").alias("update_ts")
    )


def _deduplicate_documents(polls: DataFrame, parent_keys: Sequence[str]) -> DataFrame:
    """Keep the earliest occurrence of each document per parent; `content_hash` covers both parent and document."""
    hashed = with_column_computed_once(
        _explode_work_programs(polls), "content_hash", digest(*parent_keys, "canonical")
    )
    deduplicated = earliest_per_key(
        hashed.drop("canonical"),
        ["content_hash"],
        ["update_ts", "fetch_id", "position"],
    )
    return _with_discipline_id(deduplicated)


def _explode_work_programs(polls: DataFrame) -> DataFrame:
    return (
        explode_json_documents(polls, "work_programs")
        .drop("load_date")
        .withColumnRenamed("fetched_at", "update_ts")
    )


def _with_discipline_id(documents: DataFrame) -> DataFrame:
    return documents.withColumn(
        "wp_id", read_field("work_programs", integer_field("id"))
    )
