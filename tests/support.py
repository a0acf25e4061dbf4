"""Helpers to build small landing folders and to compare results."""

import itertools
import json
from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curricle.queries.statements import build_statement
from curricle.sources import feeds

_fetch_ids = itertools.count(1)


def day(day_of_month: float) -> datetime:
    """Return midnight on the given day of January 2023, plus any fractional part of the day."""
    return datetime(2023, 1, 1) + timedelta(days=day_of_month - 1)


def make_poll(
    fetched_at: datetime, *values: object, loaded: datetime | None = None
) -> tuple:
    """Build a landing row with a new fetch ID, serializing list and dict values as JSON."""
    feed_values = (
        json.dumps(value) if isinstance(value, list | dict) else value
        for value in values
    )
    return (next(_fetch_ids), fetched_at, (loaded or fetched_at).date(), *feed_values)


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def write_feed_file(
    folder: str | Path, feed: feeds.Feed, rows: Iterable[Sequence]
) -> None:
    """Append rows to a feed as a new Parquet part file."""
    feed_dir = Path(folder, f"{feed.name}.parquet")
    feed_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(feed.schema, rows),
        feed_dir / f"part-{len(list(feed_dir.iterdir()))}.parquet",
    )


def to_multiset(rows: DataFrame | Iterable[Sequence], *columns: str) -> Counter:
    """Return rows as a multiset for order-independent comparison, rounding floats to ten significant digits."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).collect()
    return Counter(
        tuple(float(f"{v:.10g}") if isinstance(v, float) else v for v in row)
        for row in rows
    )


def values(rows: DataFrame, column: str, *order: str) -> list:
    """Collect a column into a list, sorted by `order` or, by default, by the column itself."""
    return [
        row[0] for row in rows.orderBy(*(order or [column])).select(column).collect()
    ]


def run_sql(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over a landing folder and return its column names and rows."""
    with duckdb.connect() as connection:
        for feed in feeds.ALL_FEEDS:
            path = Path(folder, f"{feed.name}.parquet")
            connection.read_parquet(
                str(path if path.is_file() else path / "*.parquet")
            ).create_view(feed.name)
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def run_statement(folder: str, name: str, columns: str = "*") -> list[tuple]:
    """Run one of the library's SQL statements by name and return its rows."""
    return run_sql(folder, f"SELECT {columns} FROM ({build_statement(name)})")[1]


def get_executed_plan(rows: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
