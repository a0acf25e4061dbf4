"""Incrementally validate a JSON array of any size and split it into one JSON string per element.

Spark's JSON functions need the whole document in a single value, and its strict parser fails on large documents.
This module parses and validates one element at a time; Spark then reads the elements as ordinary JSON.
"""

import json
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from curricle.functions.json_text import NOT_JSON, WRONG_SHAPE

_WHITESPACE_PATTERN = re.compile(r"[ \t\n\r]*")
# A parse error this close to the end of the buffer may just mean that the value is truncated.
_MAX_TOKEN_LENGTH = 12
_CHARACTERS_PER_BATCH = 1 << 22


class MalformedArrayError(ValueError):
    """Raised when the input is not an RFC 8259 array of objects. The message is 'not_json' or 'wrong_shape'."""


def iter_array_elements(chunks: Iterable[str]) -> Iterator[str]:
    """Yield the raw JSON of each object in a chunked array. Raise `MalformedArrayError` once an error is confirmed."""
    cursor = _TextCursor(iter(chunks))
    all_objects = cursor.accept("[")
    if not all_objects:
        cursor.value()
    elif not cursor.accept("]"):
        while True:
            element = cursor.value()
            all_objects = all_objects and element.startswith("{")
            if all_objects:
                yield element
            if cursor.accept("]"):
                break
            if not cursor.accept(","):
                raise MalformedArrayError(NOT_JSON)
    if cursor.peek():
        raise MalformedArrayError(NOT_JSON)
    if not all_objects:
        raise MalformedArrayError(WRONG_SHAPE)


def to_arrow_batches(elements: Iterable[str]) -> Iterator[pa.Array]:
    """Batch strings into Arrow arrays of a few megabytes each."""
    batch, size = [], 0
    for element in elements:
        batch.append(element)
        size += len(element)
        if size >= _CHARACTERS_PER_BATCH:
            yield pa.array(batch)
            batch, size = [], 0
    if batch:
        yield pa.array(batch)


def array_error_reason(text: Column) -> Column:
    """Return the reason `text` is not a JSON array of objects, or null if it is valid or null."""

    def get_error_reason(document: str | None) -> str | None:
        try:
            for _ in iter_array_elements([document if document is not None else "[]"]):
                pass
        except MalformedArrayError as error:
            return str(error)
        return None

    def validate_batch(documents: pa.Array) -> pa.Array:
        return pa.array(
            [get_error_reason(document.as_py()) for document in documents], pa.string()
        )

    return arrow_udf(validate_batch, "string")(text)


def explode_json_array(rows: DataFrame, column: str) -> DataFrame:
    """Explode the valid JSON array in `column` into one row per element, replacing it with the element's raw JSON."""

    def explode_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, document in enumerate(batch[column]):
                for elements in to_arrow_batches(
                    iter_array_elements([document.as_py()])
                ):
                    parent_rows = batch.drop_columns(column).take(
                        [row_index] * len(elements)
                    )
                    yield parent_rows.add_column(
                        batch.schema.get_field_index(column), column, elements
                    )

    return rows.mapInArrow(explode_partition, rows.schema)


class _TextCursor:
    """A buffered cursor that reads text chunks lazily and discards consumed input."""

    def __init__(self, chunks: Iterator[str]):
        self._pieces = chunks
        self._buffer = ""
        self._at = 0
        self._decoder = json.JSONDecoder(
            object_pairs_hook=_reject_duplicate_keys,
            parse_int=len,
            parse_constant=_reject_constant,
        )

    def peek(self) -> str:
        """Return the next non-whitespace character, or an empty string at the end of the input."""
        while True:
            self._at = _WHITESPACE_PATTERN.match(self._buffer, self._at).end()
            if self._at < len(self._buffer) or not self._read_more():
                return self._buffer[self._at : self._at + 1]

    def accept(self, character: str) -> bool:
        found = self.peek() == character
        self._at += found
        return found

    def value(self) -> str:
        self.peek()
        while True:
            try:
                _, end = self._decoder.raw_decode(self._buffer, self._at)
            except json.JSONDecodeError as error:
                maybe_truncated = error.msg.startswith(
                    "Unterminated"
                ) or self._near_end(error.pos)
                if not (maybe_truncated and self._read_more()):
                    raise MalformedArrayError(NOT_JSON) from error
            except RecursionError as error:
                raise MalformedArrayError(NOT_JSON) from error
            else:
                if not (self._near_end(end) and self._read_more()):
                    start, self._at = self._at, end
                    return self._buffer[start:end]

    def _near_end(self, position: int) -> bool:
        return position > len(self._buffer) - _MAX_TOKEN_LENGTH

    def _read_more(self) -> bool:
        """Refill the buffer, at least doubling the unread text so that a long element is reparsed only a few times."""
        chunks = []
        chars_needed = max(len(self._buffer) - self._at, _CHARACTERS_PER_BATCH)
        while chars_needed > 0 and (chunk := next(self._pieces, None)) is not None:
            chunks.append(chunk)
            chars_needed -= len(chunk)
        if chunks:
            self._buffer, self._at = self._buffer[self._at :] + "".join(chunks), 0
        return bool(chunks)


def _reject_duplicate_keys(pairs: list[tuple[str, object]]) -> None:
    if len(dict(pairs)) < len(pairs):
        raise MalformedArrayError(NOT_JSON)


def _reject_constant(constant: str) -> None:
    raise MalformedArrayError(NOT_JSON)
