"""Read files that each contain one JSON array of objects, usually multiline. Each file is streamed in one pass."""

import threading
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    inline,
    isnotnull,
    lit,
    regexp_replace,
)

from curricle.functions.json_text import NOT_JSON
from curricle.session import settings_changed, materialize_as_parquet
from curricle.sources.json_arrays import (
    MalformedArrayError,
    iter_array_elements,
    to_arrow_batches,
)

_MAX_FILES_IN_ERROR = 10
# Have Spark split files on closing braces instead of newlines, since a line can be arbitrarily long.
_FRAGMENT_DELIMITER = b"}"
_ONE_TASK_PER_FILE_CONFIG = dict.fromkeys(
    ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"), str(2**60)
)
# Prevents one scan from restoring these settings while a concurrent scan still depends on them.
_SCAN_LOCK = threading.Lock()


class MalformedFilesError(ValueError):
    """Raised when one or more files are not JSON arrays of objects."""


def find_malformed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each `file` under the folder that is not a JSON array of objects, with the `reason`."""
    return _scan(spark, folder)[1]


def read_json_arrays(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read JSON array files of any size into one row per element, using the given schema.

    Unlike Spark's built-in reader, this rejects empty files and trailing content after the array. Values that do
    not match the schema are read as null.
    """
    elements, errors = _scan(spark, folder)
    if malformed := errors.take(_MAX_FILES_IN_ERROR):
        raise MalformedFilesError(
            "; ".join(f"{row.file}: {row.reason}" for row in malformed)
        )
    return elements.select(inline(array(from_json("element", schema))))


def _scan(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Return a DataFrame of all files' array elements and a DataFrame of malformed files."""
    text_df = spark.read.text(
        folder, lineSep=_FRAGMENT_DELIMITER.decode(), recursiveFileLookup=True
    )
    fragments = text_df.select(
        "_metadata.file_path", "_metadata.file_size", col("value").cast("binary")
    )
    with _SCAN_LOCK, settings_changed(spark, _ONE_TASK_PER_FILE_CONFIG):
        scanned = materialize_as_parquet(
            fragments.mapInArrow(
                _split_files, "element string, file string, reason string"
            ),
            "elements",
        )
    file_results = scanned.where(isnotnull("file")).drop("element")
    errors = file_results.dropna()
    # Spark lists zero-byte files but never opens them. Fetch the file names only if the counts show that one exists.
    if file_results.count() < len(text_df._jdf.inputFiles()):
        input_files = spark.createDataFrame(pa.table({"file": text_df.inputFiles()}))
        input_files = input_files.select(
            regexp_replace("file", r"^(\w+):///", "$1:/").alias("file")
        )
        errors = errors.union(
            input_files.join(file_results, "file", "left_anti").withColumn(
                "reason", lit(NOT_JSON)
            )
        )
    return scanned.select("element").dropna(), errors


def _split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each file, yield one row per element, followed by a status row with the error reason, if any."""
    column_names = ["element", "file", "reason"]
    rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    for (path, size), file_rows in groupby(rows, lambda row: row[:2]):
        reason = None
        try:
            for elements in to_arrow_batches(
                iter_array_elements(
                    _decode_fragments((row[2] for row in file_rows), size)
                )
            ):
                yield pa.record_batch(
                    [elements, *[pa.nulls(len(elements), pa.string())] * 2],
                    column_names,
                )
        except MalformedArrayError as error:
            reason = str(error)
        except UnicodeDecodeError:
            reason = NOT_JSON
        yield pa.record_batch(
            [pa.array([value], pa.string()) for value in (None, path, reason)],
            column_names,
        )


def _decode_fragments(
    fragments: Iterable[bytes], remaining_bytes: int
) -> Iterator[str]:
    """Restore each fragment's delimiter and decode it. Only the file size shows whether the last fragment had one."""
    for fragment in fragments:
        restored = (fragment + _FRAGMENT_DELIMITER)[:remaining_bytes]
        remaining_bytes -= len(restored)
        yield restored.decode()
