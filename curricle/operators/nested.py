"""Validate JSON strings and flatten them into columns and rows.

Catalyst inlines a projected expression into every filter that references it, which would parse the same JSON
repeatedly. Filters on a generator's output are not pushed down, so all parsing here happens inside a generator,
using a single-row one where necessary.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode

from curricle.functions.json_fields import Field, elements, record_type, text
from curricle.functions.json_text import (
    JsonShape,
    box_numbers,
    canonical_json,
    json_validation_error,
    parse_with_sentinel,
    unbox_numbers,
)
from curricle.functions.scalars import digest


def with_column_computed_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like `withColumn`, but prevent Catalyst from inlining and re-evaluating the expression."""
    return rows.withColumn(name, explode(array(value)))


def validate_json(
    rows: DataFrame, columns: Sequence[str], shape: JsonShape, hash_values: bool = False
) -> DataFrame:
    """Add `fault`, the most severe error across the JSON columns: 'not_json', then 'wrong_shape', or null if valid.

    With `hash_values`, the same parse also produces `content_hash`, which is equal for rows with equal JSON
    values regardless of formatting.
    """
    frame_columns = {column: f"_{column}_frame" for column in columns}
    json_exprs = {
        column: box_numbers(column) if hash_values else column for column in columns
    }
    parse_sql = ", ".join(
        f"{parse_with_sentinel(json_exprs[column])} AS {frame}"
        for column, frame in frame_columns.items()
    )
    errors_sql = ", ".join(
        json_validation_error(column, frame, shape)
        for column, frame in frame_columns.items()
    )
    new_columns = {"fault": F.expr(f"array_min(array({errors_sql}))")}
    if hash_values:
        serialized = (
            f"to_json({shape.unframed(frame)})" for frame in frame_columns.values()
        )
        new_columns["content_hash"] = digest(*map(canonical_json, serialized))
    return (
        rows.selectExpr("*", f"inline(array(struct({parse_sql})))")
        .withColumns(new_columns)
        .drop(*frame_columns.values())
    )


def with_fields(rows: DataFrame, json_object: str, /, **fields: Field) -> DataFrame:
    """Add a column for each named field of the JSON object in `json_object`."""
    return _unpack_record(_parse_object(rows, json_object, fields), fields)


def explode_json_array(
    rows: DataFrame, json_array: str, position: str = "position", /, **fields: Field
) -> DataFrame:
    """Explode a JSON array into one row per object, with its fields, its 1-based position and the parent columns.

    A null or empty array produces no rows.
    """
    records = f"from_json({_prepare_json_text(json_array, fields)}, 'array<{record_type(fields.values())}>')"
    return _unpack_record(
        rows.selectExpr("*", f"posexplode({records}) AS (_index, _record)"),
        fields,
        position,
    )


def explode_json_results(
    rows: DataFrame, json_object: str, key: str, /, **fields: Field
) -> DataFrame:
    """Like `explode_json_array`, for the array under `key` in a JSON object. The array must contain only objects."""
    records = Field(key, f"array<{record_type(fields.values())}>").of_text(
        _prepare_json_text(json_object, fields)
    )
    return _unpack_record(
        rows.selectExpr("*", f"posexplode({records}) AS (_index, _record)"),
        fields,
        "position",
    )


def explode_json_elements(
    rows: DataFrame, json_elements: str, position: str = "position", /, **fields: Field
) -> DataFrame:
    """Like `explode_json_array`, for a nested array extracted with `elements`."""
    exploded = rows.selectExpr(
        "*", f"posexplode({json_elements}) AS (_index, _element)"
    )
    return _unpack_record(_parse_object(exploded, "_element", fields), fields, position)


def explode_nested_json(
    rows: DataFrame,
    json_object: str,
    key: str,
    position: str = "position",
    /,
    **fields: Field,
) -> DataFrame:
    """Like `explode_json_results`, but slower and tolerant of any value under `key`.

    A non-array value produces no rows, and a non-object element produces a row with null fields.
    """
    return explode_json_elements(
        rows, elements(key).of_text(json_object), position, **fields
    )


def explode_json_documents(rows: DataFrame, json_array: str) -> DataFrame:
    """Explode a JSON array into one row per element, with its `position` and `canonical` JSON.

    The array column is replaced by the element's JSON, with the original number formatting preserved.
    """
    variants = f"try_cast(try_parse_json({box_numbers(json_array)}) AS array<variant>)"
    exploded = rows.selectExpr(
        "*",
        f"posexplode(transform({variants}, item -> to_json(item))) AS (_index, _element)",
    )
    exprs = {
        json_array: unbox_numbers("_element"),
        "canonical": canonical_json("_element"),
        "position": "_index + 1",
    }
    return exploded.withColumns(
        {name: F.expr(expr) for name, expr in exprs.items()}
    ).drop("_index", "_element")


def _has_variant_fields(fields: Mapping[str, Field]) -> bool:
    return any(field.parsed_as == "variant" for field in fields.values())


def _prepare_json_text(json_text: str, fields: Mapping[str, Field]) -> str:
    return box_numbers(json_text) if _has_variant_fields(fields) else json_text


def _parse_object(
    rows: DataFrame, json_object: str, fields: Mapping[str, Field]
) -> DataFrame:
    record = f"from_json({_prepare_json_text(json_object, fields)}, '{record_type(fields.values())}')"
    return rows.selectExpr("*", f"explode(array({record})) AS _record")


def _unpack_record(
    rows: DataFrame, fields: Mapping[str, Field], position: str | None = None
) -> DataFrame:
    exprs = {name: field.of("_record") for name, field in fields.items()}
    if _has_variant_fields(fields):
        exprs |= {
            name: unbox_numbers(exprs[name])
            for name, field in fields.items()
            if field == text(field.key)
        }
    columns = {name: F.expr(expr) for name, expr in exprs.items()}
    if position:
        columns[position] = F.expr("_index + 1")
    return rows.withColumns(columns).drop("_index", "_element", "_record")
