"""The landing zone: one append-only Parquet file or folder per feed."""

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    lit,
    monotonically_increasing_id,
    timestamp_micros,
    unix_micros,
    xxhash64,
)
from pyspark.sql.types import StructType

from curricle.operators.ranking import newest
from curricle.session import apply_planner_defaults
from curricle.sources.feeds import POLL_ORDER, Feed
from curricle.sources.files import HadoopPath

# Columns that identify a landed file. `modified` is in microseconds.
FILE_COLUMNS = ("path", "size", "modified")


def file_modified_since(modified_micros: int) -> Column:
    """Return whether a row's source file was modified at or after `modified_micros`."""
    return col("_metadata.file_modification_time") >= timestamp_micros(
        lit(modified_micros)
    )


@dataclass(frozen=True)
class Landing:
    """The rows under `folder` with a load date from `loaded_from` (inclusive) to `loaded_before` (exclusive)."""

    spark: SparkSession
    folder: str
    loaded_from: date | None = None
    loaded_before: date | None = None

    def __post_init__(self) -> None:
        apply_planner_defaults(self.spark)

    def split(self, cutoff_date: date) -> tuple["Landing", "Landing"]:
        """Split into two load date ranges: before `cutoff_date`, and on or after it."""
        return replace(self, loaded_before=cutoff_date), replace(
            self, loaded_from=cutoff_date
        )

    def so_far(self) -> "Landing":
        """Return this date range extended to include all earlier loads."""
        return replace(self, loaded_from=None)

    def earlier(self) -> "Landing":
        """Return the loads before this date range. Requires `loaded_from` to be set."""
        return replace(self, loaded_from=None, loaded_before=self.loaded_from)

    def path(self, feed: Feed) -> str:
        return f"{self.folder}/{feed.name}.parquet"

    def files(self, feed: Feed) -> DataFrame:
        """List the feed's committed files, regardless of load date, without opening them."""
        files_df = self.spark.read.format("binaryFile").load(self.path(feed))
        return files_df.select("path", "length", unix_micros("modificationTime")).toDF(
            *FILE_COLUMNS
        )

    def rows(self, feed: Feed, modified_from: int | None = None) -> DataFrame:
        """Read the raw rows, including duplicates and invalid rows. Files older than `modified_from` are skipped."""
        rows = self.spark.read.schema(feed.schema).parquet(self.path(feed))
        if modified_from is not None:
            rows = rows.where(file_modified_since(modified_from))
        return self._in_range(rows)

    def screened(self, feed: Feed) -> DataFrame:
        """Return all rows, with a rejection `reason` for the invalid ones."""
        return feed.screen(self.rows(feed))

    def usable(self, feed: Feed) -> DataFrame:
        """Return the valid rows. Duplicates are kept so that callers can deduplicate after dropping the raw JSON."""
        return feed.usable(self.rows(feed))

    def newest(self, feed: Feed, *keys: str) -> DataFrame:
        """Return the latest valid row for each key."""
        return newest(self.usable(feed), keys, POLL_ORDER)

    def contents(self, feed: Feed) -> DataFrame:
        """Return the valid rows deduplicated by content, keeping the first occurrence."""
        return feed.contents(self.rows(feed))

    def stream(self, feed: Feed, files_per_batch: int | None = None) -> DataFrame:
        """Read the feed as a stream of newly landed files."""
        reader = self.spark.readStream.schema(feed.schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        path = self.path(feed)
        if HadoopPath(self.spark, path).is_file():
            # The file stream source requires a directory or a glob, so use a glob that matches only this file.
            path = f"{self.folder}/{{{feed.name}.parquet}}"
        return self._in_range(reader.parquet(path))

    def append(self, feed: Feed, rows: DataFrame, load_date: date) -> None:
        """Append rows with new fetch IDs. The rows must have `fetched_at` and the feed-specific columns."""
        last_id = None
        if HadoopPath(self.spark, self.path(feed)).exists():
            last_id = (
                Landing(self.spark, self.folder)
                .rows(feed)
                .agg(F.max("fetch_id"))
                .first()[0]
            )
        fetch_id = monotonically_increasing_id() + (last_id or 0) + 1
        with_metadata = rows.withColumns(
            {"fetch_id": fetch_id, "load_date": lit(load_date)}
        )
        conformed = with_metadata.to(StructType.fromDDL(feed.schema))
        conformed.write.partitionBy("load_date").mode("append").parquet(self.path(feed))

    def state(self, feed: Feed) -> str:
        """Return a fingerprint of the feed's current input, based on its committed files and the load date range.

        Call this before reading the rows, so that the fingerprint never covers a file that was not read.
        """
        file_stats = (
            self.files(feed).agg(count("*"), bit_xor(xxhash64(*FILE_COLUMNS))).first()
        )
        return f"{self.loaded_from} {self.loaded_before} {tuple(file_stats)}"

    def _in_range(self, rows: DataFrame) -> DataFrame:
        if self.loaded_from:
            rows = rows.where(col("load_date") >= self.loaded_from)
        if self.loaded_before:
            rows = rows.where(col("load_date") < self.loaded_before)
        return rows
