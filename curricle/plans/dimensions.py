"""The dimension and bridge tables of the detail layer, each fully rebuilt from staging."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    inline,
    isnotnull,
    json_array_length,
    lit,
    struct,
)

from curricle.functions.curriculum import state_code, state_name
from curricle.functions.json_fields import distinct_ids, elements, integer_field, text
from curricle.functions.scalars import as_integer
from curricle.operators.joins import skew_aware_join
from curricle.operators.nested import (
    explode_json_array,
    explode_json_elements,
    explode_nested_json,
)
from curricle.operators.ranking import newest
from curricle.plans.work_lists import get_latest_listings
from curricle.sources.feeds import POLL_ORDER
from curricle.vocabulary import LEVELS, STATE_NAMES, DegreeLevel
from curricle.warehouse.tables import VERSION_ORDER

EDITOR_DETAILS = ("username", "first_name", "last_name", "email", "isu_number")
_EDITOR = {"id": integer_field("id"), **{key: text(key) for key in EDITOR_DETAILS}}
_ELEMENT_ORDER = (*VERSION_ORDER, "position")


def states(spark: SparkSession) -> DataFrame:
    """Build the lookup table of the five discipline states."""
    return _literal_rows(spark, ("code", "name"), STATE_NAMES.items())


def levels(spark: SparkSession) -> DataFrame:
    """Build the lookup table of the three degree levels."""
    return _literal_rows(spark, DegreeLevel._fields, LEVELS).withColumn(
        "id", col("id").cast("bigint")
    )


def directions(dir_disc: DataFrame) -> DataFrame:
    """Return the latest registry id and title for every (direction, intake year) pair ever staged."""
    exploded = explode_json_array(
        dir_disc,
        "dir_list",
        constr_id=integer_field("id"),
        selection_year=integer_field("year", "int"),
        isu_id=integer_field("ap_isu_id"),
        title=text("title"),
    ).where(isnotnull("constr_id"))
    key_columns = ["constr_id", "selection_year"]
    return newest(exploded, key_columns, _ELEMENT_ORDER).select(
        *key_columns, "isu_id", "title"
    )


def units(unit_disc: DataFrame) -> DataFrame:
    """Return each teaching unit with its latest staged title."""
    latest = newest(unit_disc, ["faculty_id"], VERSION_ORDER)
    return latest.select("faculty_id", col("faculty_title").alias("unit_title"))


def editors(unit_disc: DataFrame) -> DataFrame:
    """Return the latest staged record for each current or former discipline editor."""
    entries = explode_nested_json(
        unit_disc, "disc_list", "editors", "editor_position", **_EDITOR
    )
    return _get_latest_entries(entries, VERSION_ORDER)


def editor_entries(valid_unit_polls: DataFrame) -> DataFrame:
    """Explode unit polls into one row per poll, discipline and editor."""
    discipline_entries = explode_json_array(
        valid_unit_polls,
        "work_programs",
        wp_id=integer_field("id"),
        editors=elements("editors"),
    )
    return explode_json_elements(
        discipline_entries, "editors", "editor_position", **_EDITOR
    )


def get_latest_editors(valid_unit_polls: DataFrame) -> DataFrame:
    """Return the latest record for each editor in the given polls."""
    return _get_latest_entries(editor_entries(valid_unit_polls), POLL_ORDER)


def fields_of_study(op_dir: DataFrame) -> DataFrame:
    """Map each field-of-study number to the smallest of the many ids that the service assigns to it."""
    direction_entries = explode_json_array(
        op_dir.select("dir_list").distinct(),
        "dir_list",
        fields=elements("field_of_study"),
    )
    fields = explode_json_elements(
        direction_entries,
        "fields",
        direction_code=text("number"),
        direction_id=integer_field("id"),
    )
    valid_fields = fields.dropna(subset=["direction_code", "direction_id"])
    return valid_fields.groupBy("direction_code").agg(
        F.min("direction_id").alias("direction_id")
    )


def plans(
    descriptions: DataFrame, fields: DataFrame, units: DataFrame, levels: DataFrame
) -> DataFrame:
    """Return the registry's plans with their manually entered field, faculty and study period resolved to ids.

    Lookups require an exact match and otherwise yield null. If units share a title, the smallest id is used.
    """
    faculties = units.groupBy(col("unit_title").alias("faculty_name")).agg(
        F.min("faculty_id").alias("unit_id")
    )
    periods = levels.select(
        "training_period", col("id").alias("level_id"), col("name").alias("level_name")
    )
    resolved = skew_aware_join(
        skew_aware_join(descriptions, fields, "direction_code"),
        faculties,
        "faculty_name",
    )
    # Safe to broadcast: there are only three levels, regardless of data volume.
    return resolved.join(broadcast(periods), "training_period", "left").select(
        "id",
        "direction_id",
        as_integer("edu_program_id").alias("edu_program_id"),
        "edu_program_name",
        "unit_id",
        "level_id",
        "level_name",
        as_integer("selection_year", "int").alias("selection_year"),
    )


def get_latest_teaching_units(unit_disc: DataFrame) -> DataFrame:
    """Map each discipline to the teaching unit of its latest staged document."""
    latest = newest(unit_disc.where(isnotnull("wp_id")), ["wp_id"], _ELEMENT_ORDER)
    return latest.select("wp_id", col("faculty_id").alias("unit_id"))


def disciplines(dir_disc: DataFrame, unit_disc: DataFrame) -> DataFrame:
    """Return the latest staged record and teaching unit of every discipline ever listed in any plan."""
    exploded = explode_json_array(
        dir_disc,
        "disc_list",
        wp_id=integer_field("id"),
        discipline_code=text("discipline_code"),
        wp_title=text("title"),
        wp_description=text("description"),
        status=text("status"),
    ).where(isnotnull("wp_id"))
    latest = newest(exploded, ["wp_id"], _ELEMENT_ORDER).select(
        "wp_id",
        as_integer("discipline_code").alias("discipline_code"),
        "wp_title",
        "wp_description",
        state_code("status").alias("wp_status"),
        state_name("status").alias("state_name"),
    )
    return latest.join(get_latest_teaching_units(unit_disc), "wp_id", "left")


def markup(disc_annot: DataFrame) -> DataFrame:
    """Return the latest prerequisites and outcomes for each discipline code, with their counts."""
    return newest(disc_annot, ["discipline_code"], VERSION_ORDER).select(
        "discipline_code",
        col("constr_id").alias("id"),
        "prerequisites",
        "outcomes",
        json_array_length("prerequisites").alias("prerequisites_cnt"),
        json_array_length("outcomes").alias("outcomes_cnt"),
    )


def plan_disciplines(listings: DataFrame) -> DataFrame:
    """Build the bridge table from plans, keyed by registry id, to their current disciplines."""
    return (
        get_latest_listings(listings)
        .withColumn("up_id", explode(distinct_ids("dir_list", "ap_isu_id")))
        .select("up_id", explode(distinct_ids("disc_list")).alias("wp_id"))
        .distinct()
    )


def discipline_editors(documents: DataFrame) -> DataFrame:
    """Build the bridge table from disciplines to current and former editors, given `wp_id` and `disc_list`."""
    entries = explode_nested_json(
        documents, "disc_list", "editors", editor_id=integer_field("id")
    )
    return entries.select("wp_id", "editor_id").dropna().distinct()


def discipline_editors_from_polls(valid_unit_polls: DataFrame) -> DataFrame:
    """Build the discipline-editor bridge table directly from unit polls."""
    return (
        editor_entries(valid_unit_polls)
        .select("wp_id", col("id").alias("editor_id"))
        .dropna()
        .distinct()
    )


def _get_latest_entries(entries: DataFrame, order: Sequence[str]) -> DataFrame:
    latest = newest(
        entries.where(isnotnull("id")), ["id"], [*order, "position", "editor_position"]
    )
    return latest.select(*_EDITOR)


def _literal_rows(
    spark: SparkSession, column_names: Sequence[str], rows: Iterable[Sequence]
) -> DataFrame:
    structs = [
        struct(*(lit(value).alias(name) for name, value in zip(column_names, row)))
        for row in rows
    ]
    return spark.range(0, 1, numPartitions=1).select(inline(array(*structs)))
