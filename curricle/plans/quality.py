"""Data quality checks for landed data that the warehouse would reject, drop or silently load incorrectly."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    bool_and,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    expr,
    inline,
    inline_outer,
    isnotnull,
    lit,
    map_entries,
    posexplode,
    struct,
    to_date,
    transform,
    when,
)

from curricle.functions.json_fields import (
    Field,
    distinct_ids,
    array_element_field,
    integer_field,
    read_field,
    read_records,
    read_values,
    text,
)
from curricle.functions.json_text import json_type
from curricle.functions.scalars import as_integer, is_true, integer_sql, ratio
from curricle.operators.constraints import find_duplicate_keys, find_length_violations
from curricle.operators.joins import skew_aware_join, anti_join
from curricle.operators.nested import (
    explode_json_array,
    explode_json_results,
    with_fields,
)
from curricle.operators.timelines import with_previous
from curricle.plans import dimensions
from curricle.plans.change_logs import PLAN_CONTENTS
from curricle.session import materialize
from curricle.sources.feeds import DIRECTIONS, DISCIPLINES, POLL_ORDER
from curricle.sources.paging import parse_declared_size, page_count
from curricle.warehouse import tables

CRAWL_KEYS = ("feed_id", "run_date")


def find_conflicting_keys(plan_lists: DataFrame, unit_polls: DataFrame) -> DataFrame:
    """Find direction, unit and editor keys with more than one set of values across usable polls."""
    directions = explode_json_array(
        plan_lists,
        DIRECTIONS,
        id=integer_field("id"),
        year=integer_field("year", "int"),
        ap_isu_id=integer_field("ap_isu_id"),
        title=text("title"),
    )
    candidates = {
        "dirs": (directions.select("id", "year", "ap_isu_id", "title"), ["id", "year"]),
        "units": (unit_polls.select(col("unit_id").alias("id"), "title"), ["id"]),
        "editors": (
            dimensions.editor_entries(unit_polls).select(
                "id", *dimensions.EDITOR_DETAILS
            ),
            ["id"],
        ),
    }
    conflicts = _union_by_name(
        *(
            find_duplicate_keys(df.distinct(), key_columns).withColumn(
                "dimension", lit(name)
            )
            for name, (df, key_columns) in candidates.items()
        )
    )
    return conflicts.select(
        "dimension", "id", "year", col("occurrences").alias("variants")
    )


def overlong_texts(unit_polls: DataFrame) -> DataFrame:
    """Find unit titles and editor details in usable polls that exceed the dimensions' column length limits."""
    titles = unit_polls.withColumnRenamed("title", "unit_title")
    return _union_by_name(
        find_length_violations(titles, "unit_id", tables.UNITS.max_lengths),
        find_length_violations(
            dimensions.editor_entries(unit_polls), "id", tables.EDITORS.max_lengths
        ),
    )


def find_invalid_integers(
    plan_lists: DataFrame, registry_responses: DataFrame
) -> DataFrame:
    """Find invalid integer values in usable rows, with occurrence counts and first and last seen timestamps."""
    listing_errors = concat(
        _tag_with_field_name(
            read_values(
                DISCIPLINES, _invalid_integer_field("discipline_code", "bigint")
            ),
            "discipline_code",
        ),
        _tag_with_field_name(
            read_values(DIRECTIONS, _invalid_integer_field("year", "int")), "year"
        ),
    )
    registry_errors = concat(
        *(
            _tag_with_field_name(
                read_field(
                    "body",
                    array_element_field(
                        "result", _invalid_integer_field(key, sql_type)
                    ),
                ),
                key,
            )
            for key, sql_type in (
                ("edu_program_id", "bigint"),
                ("selection_year", "int"),
            )
        )
    )
    errors = _union_by_name(
        plan_lists.select(*POLL_ORDER, posexplode(listing_errors)),
        registry_responses.select(*POLL_ORDER, posexplode(registry_errors)),
    )
    return (
        errors.distinct()
        .groupBy("col.field", "col.value")
        .agg(count("*").alias("occurrences"), *_first_last_seen_aggs())
    )


def find_orphan_ids(
    plan_lists: DataFrame,
    plan_details: DataFrame,
    unit_polls: DataFrame,
    markup: DataFrame,
    tool_pages: DataFrame,
) -> DataFrame:
    """Find ids referenced in one feed's usable rows but missing from another's."""
    discipline_records = read_records(
        DISCIPLINES,
        discipline=integer_field("id"),
        code=integer_field("discipline_code"),
    )
    listed_ids = plan_lists.select(
        col("plan_id").alias("plan"), inline_outer(discipline_records)
    ).unpivot([], None, "entity", "id")
    other_feed_ids = _union_by_name(
        plan_details.select(lit("plan").alias("entity"), col("plan_id").alias("id")),
        unit_polls.select(
            lit("discipline").alias("entity"),
            explode(distinct_ids("work_programs")).alias("id"),
        ),
        markup.select(
            lit("code").alias("entity"), as_integer("discipline_code").alias("id")
        ),
    )
    references = _union_by_name(
        listed_ids.withColumn("listed", lit(True)),
        other_feed_ids.withColumn("listed", lit(False)),
    )
    id_coverage = materialize(
        references.where(isnotnull("id"))
        .groupBy("entity", "id")
        .agg(bool_or("listed").alias("listed"), bool_and("listed").alias("only_listed"))
    )
    entity = col("entity")
    only_listed = col("only_listed")
    kind = (
        when(only_listed & (entity == "plan"), "plan_without_detail")
        .when(only_listed & (entity == "discipline"), "discipline_without_unit")
        .when(only_listed & (entity == "code"), "code_without_markup")
        .when(~col("listed") & (entity == "plan"), "detail_without_plan")
    )
    tools = explode_json_results(
        tool_pages,
        "body",
        "results",
        tool=integer_field("id"),
        id=integer_field("wp_id"),
    )
    disciplines = id_coverage.where(col("listed") & (entity == "discipline")).select(
        "id"
    )
    orphan_tools = anti_join(tools.select("tool", "id").dropna(), disciplines)
    return _union_by_name(
        id_coverage.select(kind.alias("kind"), "id").where(isnotnull("kind")),
        orphan_tools.select(
            lit("tool_without_discipline").alias("kind"), col("tool").alias("id")
        ).distinct(),
    )


def crawl_completeness(
    all_pages: DataFrame, latest_pages: DataFrame, page_size: int
) -> DataFrame:
    """Check each listing crawl against its declared size, using the latest usable response per page."""
    parsed = with_fields(
        latest_pages,
        "body",
        count=integer_field("count"),
        tool_ids=array_element_field("results", integer_field("id")),
    )
    pages = materialize(parsed.select(*CRAWL_KEYS, "page", "count", "tool_ids"))
    sizes = (
        pages.where(col("page") == 1)
        .select(*CRAWL_KEYS, parse_declared_size(col("count")).alias("declared"))
        .withColumn("expected_pages", page_count(col("declared"), page_size))
    )
    is_expected_page = col("page").between(1, col("expected_pages"))
    found_pages = (
        skew_aware_join(pages, sizes, CRAWL_KEYS)
        .groupBy(*CRAWL_KEYS)
        .agg(count_if(is_expected_page).alias("found_pages"))
    )
    tools = pages.select(*CRAWL_KEYS, explode("tool_ids").alias("id"))
    tool_counts = tools.groupBy(*CRAWL_KEYS).agg(count_distinct("id").alias("tools"))

    crawls = all_pages.select(*CRAWL_KEYS).distinct()
    for metrics in (sizes, found_pages, tool_counts):
        crawls = crawls.join(metrics, list(CRAWL_KEYS), "left")
    summary = crawls.select(
        *sizes.columns,
        (col("expected_pages") - col("found_pages")).alias("missing_pages"),
        coalesce("tools", lit(0)).alias("tools"),
    )
    return summary.withColumn(
        "complete",
        is_true((col("missing_pages") == 0) & (col("tools") == col("declared"))),
    )


def profile_schema_drift(usable_responses: DataFrame) -> DataFrame:
    """Report the frequency and first and last seen timestamps of each top-level response key and JSON type."""
    field_types = expr(
        f"transform_values(cast(parse_json(body) AS map<string, variant>), (key, value) -> {json_type('value')})"
    )
    schemas = materialize(
        usable_responses.select(*POLL_ORDER, map_entries(field_types).alias("layout"))
        .distinct()
        .groupBy("layout")
        .agg(count("*").alias("responses"), *_first_last_seen_aggs())
    )
    total_responses = schemas.agg(F.sum("responses")).scalar()
    return (
        schemas.select(
            inline("layout").alias("field", "json_type"),
            "responses",
            "first_seen",
            "last_seen",
        )
        .groupBy("field", "json_type")
        .agg(
            F.sum("responses").alias("responses"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("share", ratio("responses", total_responses))
        .select("field", "json_type", "responses", "share", "first_seen", "last_seen")
    )


def count_late_arrivals(plan_polls: DataFrame) -> DataFrame:
    """Count duplicate, late-arriving and out-of-order plan polls per load date."""
    polls = plan_polls.groupBy("plan_id", "load_date", *POLL_ORDER).agg(
        count("*").alias("deliveries")
    )
    # There is one row per plan and load date, so the number of days bounds each window partition's size.
    prior_days_window = (
        Window.partitionBy("plan_id")
        .orderBy("load_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    high_watermarks = (
        plan_polls.groupBy("plan_id", "load_date")
        .agg(F.max("fetched_at").alias("newest"))
        .select(
            "plan_id",
            "load_date",
            F.max("newest").over(prior_days_window).alias("newest_before"),
        )
    )
    delay_days = datediff("load_date", to_date("fetched_at"))
    return (
        skew_aware_join(polls, high_watermarks, ["plan_id", "load_date"])
        .groupBy("load_date")
        .agg(
            count("*").alias("polls"),
            F.sum(col("deliveries") - 1).alias("copies"),
            count_if(delay_days > 0).alias("delayed"),
            F.max(delay_days).alias("max_delay_days"),
            count_if(col("newest_before") > col("fetched_at")).alias("out_of_order"),
        )
    )


def vanished_plans(
    plan_lists: DataFrame, plan_details: DataFrame, threshold_days: int
) -> DataFrame:
    """Find plans whose last usable poll is more than `threshold_days` older than the latest poll overall."""
    observations = _union_by_name(
        plan_lists.select("plan_id", "fetched_at"),
        plan_details.select(
            "plan_id", "fetched_at", struct(*POLL_ORDER, "on_check").alias("detail")
        ),
    )
    plans = materialize(
        observations.groupBy("plan_id").agg(
            *_first_last_seen_aggs(), F.max("detail").on_check.alias("last_status")
        )
    )
    latest_poll_ts = plans.agg(F.max("last_seen")).scalar()
    return (
        plans.withColumn(
            "days_silent", datediff(to_date(latest_poll_ts), to_date("last_seen"))
        )
        .where(col("days_silent") > threshold_days)
        .select("plan_id", "first_seen", "last_seen", "days_silent", "last_status")
    )


def count_cosmetic_changes(content_observations: DataFrame) -> DataFrame:
    """Count each plan's polls that match the previous poll, differ only in JSON formatting, or differ in content."""
    same_text = col("text_hash") == col("previous.text_hash")
    same_content = col("content_hash") == col("previous.content_hash")
    return (
        with_previous(
            content_observations, PLAN_CONTENTS.timeline, "text_hash", "content_hash"
        )
        .groupBy(col("constr_id").alias("plan_id"))
        .agg(
            count("*").alias("polls"),
            count_if(same_text).alias("identical"),
            count_if(same_content & ~same_text).alias("respelled"),
            count_if(~same_content).alias("real_changes"),
        )
    )


def count_vocabulary_usage(
    states: DataFrame, levels: DataFrame, plan_lists: DataFrame, plan_details: DataFrame
) -> DataFrame:
    """Count the distinct disciplines that ever had each state and the distinct plans that ever had each level."""
    entries = _union_by_name(
        states.withColumn("dimension", lit("state")),
        levels.withColumnRenamed("id", "level_id").withColumn(
            "dimension", lit("level")
        ),
    )
    statuses = explode_json_array(
        plan_lists, DISCIPLINES, id=integer_field("id"), code=text("status")
    )
    qualifications = explode_json_array(
        plan_details, DIRECTIONS, code=text("qualification")
    )
    references = _union_by_name(
        statuses.select(lit("state").alias("dimension"), "code", "id"),
        qualifications.select(
            lit("level").alias("dimension"), "code", col("plan_id").alias("id")
        ),
    )
    counts = references.groupBy("dimension", "code").agg(
        count_distinct("id").alias("used_by")
    )
    usage = entries.join(counts, ["dimension", "code"], "left").fillna(0, ["used_by"])
    return usage.select(
        "dimension", "code", "name", "level_id", "training_period", "used_by"
    )


def _invalid_integer_field(key: str, sql_type: str) -> Field:
    """Build a field that yields its raw text if it cannot be parsed as an integer, and null otherwise."""
    return Field(
        key,
        convert=lambda value: f"if({integer_sql(value, sql_type)} IS NULL, {value}, NULL)",
    )


def _tag_with_field_name(values: Column, field_name: str) -> Column:
    label = lit(field_name).alias("field")
    return transform(
        array_compact(values), lambda value: struct(label, value.alias("value"))
    )


def _first_last_seen_aggs() -> tuple[Column, Column]:
    return F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias(
        "last_seen"
    )


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
