"""Declarative extraction of typed fields from JSON objects.

The source services may quote numbers, omit keys or change types without notice. Each field is therefore parsed
as permissively as possible and converted afterwards, so one malformed value does not null out other fields.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import array_compact, array_distinct, expr, get

from curricle.functions.json_text import unbox_numbers
from curricle.functions.scalars import integer_sql


@dataclass(frozen=True)
class Field:
    """A JSON field definition: its key, the type to parse it as, and the SQL conversion applied after parsing."""

    key: str
    parsed_as: str = "string"
    convert: Callable[[str], str] = lambda value: value

    def of(self, record: str) -> str:
        """Return SQL that extracts and converts this field from a struct parsed with it in the schema."""
        return self.convert(f"{record}.`{self.key}`")

    def of_text(self, json_sql: str) -> str:
        """Return SQL that extracts and converts this field from a JSON object string."""
        return self.of(f"from_json({json_sql}, '{record_type([self])}')")


def text(key: str) -> Field:
    """Define a string field. Non-string values are returned as JSON text."""
    return Field(key)


def integer_field(key: str, sql_type: str = "bigint") -> Field:
    """Define a field that accepts quoted or unquoted integers. Any other value becomes null."""
    return Field(key, convert=lambda value: integer_sql(value, sql_type))


def hashed_field(key: str) -> Field:
    """Define a field read as the hex SHA-256 of its text, truncated to 128 bits, for presence and equality checks."""
    return Field(key, convert=lambda value: f"left(sha2({value}, 256), 32)")


def document(key: str) -> Field:
    """Define a field read as JSON text; JSON null becomes null. The flattening operators preserve number formatting."""
    return Field(
        key,
        "variant",
        lambda value: unbox_numbers(
            f"if(is_variant_null({value}), NULL, to_json({value}))"
        ),
    )


def elements(key: str) -> Field:
    """Define a nested array field with elements read as strings; null if the value is not an array."""
    return Field(key, "array<string>")


def array_element_field(key: str, field: Field) -> Field:
    """Define a field that extracts `field` from each object in a nested array; null if the value is not an array."""
    return Field(
        key,
        "array<string>",
        lambda items: f"transform({items}, item -> {field.of_text('item')})",
    )


def nested_field(key: str, field: Field) -> Field:
    """Define a field that extracts `field` from a nested object."""
    return Field(key, record_type([field]), field.of)


def record_type(fields: Iterable[Field]) -> str:
    """Build a struct schema with only these fields, so the parser can skip all others."""
    field_ddls = dict.fromkeys(f"`{field.key}`:{field.parsed_as}" for field in fields)
    return f"struct<{','.join(field_ddls)}>"


def read_field(json_col: str, field: Field) -> Column:
    """Extract one field from a JSON object column."""
    return expr(field.of_text(json_col))


def read_values(json_col: str, field: Field) -> Column:
    """Extract one field from each object in a JSON array column. Null input yields an empty array."""
    return _transform_records(json_col, [field], field.of("record"))


def read_records(json_col: str, **fields: Field) -> Column:
    """Parse a JSON array column into an array of structs with the named fields. Null input yields an empty array."""
    field_exprs = ", ".join(
        f"{field.of('record')} AS `{name}`" for name, field in fields.items()
    )
    return _transform_records(json_col, fields.values(), f"struct({field_exprs})")


def first_record(json_col: str, **fields: Field) -> Column:
    """Return the first object of a JSON array as a struct, or null if there is none."""
    return get(read_records(json_col, **fields), 0)


def distinct_ids(json_col: str, key: str = "id") -> Column:
    """Return the distinct non-null integer values of `key` across the objects of a JSON array."""
    return array_distinct(array_compact(read_values(json_col, integer_field(key))))


def _transform_records(
    json_col: str, fields: Iterable[Field], element_sql: str
) -> Column:
    records = f"from_json({json_col}, 'array<{record_type(fields)}>')"
    return expr(f"transform(coalesce({records}, array()), record -> {element_sql})")
