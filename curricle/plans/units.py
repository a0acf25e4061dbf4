"""Teaching unit exports from the service: JSON array files with nested disciplines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, array_size, col, lit

from curricle.functions.scalars import size_or_zero, array_or_empty

# Read nested ids as strings and editors as raw JSON so quoted numbers or malformed entries do not break parsing.
UNIT_FILE_SCHEMA = (
    "id bigint, title string, "
    "work_programs array<struct<id: string, title: string, discipline_code: string, editors: array<string>>>"
)


def compute_unit_sizes(units: DataFrame) -> DataFrame:
    """Count each exported unit's disciplines (null if the list is missing) and editor entries."""
    editor_entry_count = aggregate(
        array_or_empty("work_programs"),
        lit(0).cast("bigint"),
        lambda acc, discipline: acc + size_or_zero(discipline.editors),
    )
    return units.select(
        col("id").alias("unit_id"),
        "title",
        array_size("work_programs").alias("disciplines"),
        editor_entry_count.alias("editor_entries"),
    )
