"""Database-style constraint checks that return violations as DataFrames."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, char_length, col, count, inline, lit, struct


def find_duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their `occurrences`. As with SQL UNIQUE, keys containing a null are ignored."""
    key_counts = (
        rows.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(count("*").alias("occurrences"))
    )
    return key_counts.where(col("occurrences") > 1)


def find_length_violations(
    rows: DataFrame, id_column: str, max_lengths: Mapping[str, int]
) -> DataFrame:
    """Return distinct values that exceed their column's maximum length in code points, with their row ids."""
    field_structs = [
        struct(
            lit(name).alias("field"),
            col(name).alias("value"),
            lit(limit).alias("max_length"),
        )
        for name, limit in max_lengths.items()
    ]
    return (
        rows.select(col(id_column).alias("id"), inline(array(*field_structs)))
        .select(
            "field", "id", "value", char_length("value").alias("length"), "max_length"
        )
        .where(col("length") > col("max_length"))
        .distinct()
    )
