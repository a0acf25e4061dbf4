"""Shared text utilities: size-bounded chunking, word hashing and joins on document keys."""

import string
import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct, xxhash64

from curricle.llm.arrays import (
    Ragged,
    sizes_to_offsets,
    concat_ranges,
    run_starts,
    mix64,
)
from curricle.operators.joins import skew_aware_join

# Approximate amount of text a task processes at a time. A longer text is never split across chunks.
CHUNK_BYTES = 1 << 19
_ROW_OVERHEAD_BYTES = 128

WHITE_SPACE = " \t\n\v\f\r"
WHITE_SPACE_AND_PUNCTUATION = WHITE_SPACE + string.punctuation

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def document_key() -> Column:
    """Build a join key from the document id and text hash. Unlike the id alone, it is null-safe."""
    return struct("doc_id", xxhash64(text_or_empty()).alias("text_hash")).alias(
        "document"
    )


def keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(document_key(), text_or_empty())


def join_document_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join `docs` to `results`, which must have at most one row per `document` key."""
    join_key = f"document_{uuid.uuid4().hex}"
    results = results.withColumnRenamed("document", join_key)
    keyed_docs = docs.withColumn(join_key, document_key()).drop(
        *(name for name in results.columns if name != join_key)
    )
    return skew_aware_join(keyed_docs, results.hint("merge"), join_key).drop(join_key)


def select_documents(docs: DataFrame, selected: DataFrame) -> DataFrame:
    """Return one row of `docs` for each `document` key in `selected`."""
    join_key = f"document_{uuid.uuid4().hex}"
    keys = selected.select(col("document").alias(join_key)).hint("merge")
    return (
        docs.withColumn(join_key, document_key())
        .join(keys, join_key, "left_semi")
        .dropDuplicates([join_key])
        .drop(join_key)
    )


def text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks by the byte size of their `text` column."""
    for batch in batches:
        for start, size in _chunk_bounds(batch["text"]):
            yield batch.slice(start, size)


def map_texts(
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column,
    *extra_columns: Column,
) -> Column:
    """A column computed by a function that maps a chunk of texts, and of any other columns, to as many results."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        chunks = (
            [column.slice(*bounds) for column in columns]
            for bounds in _chunk_bounds(*columns)
        )
        return pa.concat_arrays([func(*chunk) for chunk in chunks])

    return arrow_udf(apply_in_chunks, return_type)(text, *extra_columns)


def word_hashes(
    texts: pa.Array, separators: str = WHITE_SPACE, stem_bytes: int | None = None
) -> Ragged:
    """Split each text on the ASCII `separators`, lowercase A-Z, and return a 64-bit hash per word.

    If `stem_bytes` is set, only that many leading bytes of each word are hashed.
    """
    raw = Ragged.from_bytes(texts)
    translation_table = bytes.maketrans(
        (string.ascii_uppercase + separators).encode(),
        (string.ascii_lowercase + " " * len(separators)).encode(),
    )
    padded = raw.padded(ord(" "), before=1)
    data = padded.values.tobytes().translate(translation_table) + b" " * 8
    in_word = np.frombuffer(data, np.uint8) != ord(" ")
    edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = edges[::2]
    sizes = edges[1::2] - edges[::2]
    if stem_bytes is not None:
        sizes = np.minimum(sizes, stem_bytes)
    return Ragged(
        _hash_spans(data, starts, sizes), np.searchsorted(starts, padded.offsets)
    )


def _hash_spans(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash spans in 8-byte blocks. `data` must have at least 7 bytes of padding after the last span."""
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    hashes = mix64(
        blocks[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    ) + sizes.astype(np.uint64)
    long_spans = np.flatnonzero(sizes > 8)
    tail_counts = (sizes[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, tail_counts)
    offsets = 8 * concat_ranges(1, tail_counts)
    tail_blocks = (
        blocks[starts[span_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(sizes[span_ids] - offsets, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(tail_blocks ^ mix64(offsets)), sizes_to_offsets(tail_counts)[:-1]
    )
    return hashes


def _chunk_bounds(*columns: pa.Array) -> Iterator[tuple[int, int]]:
    """Return the start row and row count of each chunk, based on the byte size of the non-nested columns."""
    text_columns = (column for column in columns if not pa.types.is_nested(column.type))
    sizes = sum(
        pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
        for column in text_columns
    )
    starts = run_starts(
        sizes_to_offsets(sizes + _ROW_OVERHEAD_BYTES)[:-1] // CHUNK_BYTES
    )
    return zip(
        starts.tolist(), np.diff(starts, append=len(sizes)).tolist(), strict=True
    )
