"""Track the landed files each table has consumed, for incremental loading."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnull, lit, when

from curricle.functions.scalars import is_true
from curricle.session import materialize
from curricle.sources.feeds import Feed
from curricle.sources.landing import FILE_COLUMNS, Landing, file_modified_since
from curricle.warehouse import Table, Warehouse, tables


@contextmanager
def new_arrivals(
    landing: Landing, warehouse: Warehouse, feed: Feed, target: Table
) -> Iterator[DataFrame | None]:
    """Yield the rows of committed files that `target` has not consumed, or None if there are no such files.

    Files are marked as consumed when the block exits without an error. They are selected by modification time to
    avoid collecting file names to the driver, so a consumed file that is newer than a pending one is read again,
    and the load must tolerate this. Partially consumed files resume from the earliest checkpointed load date.
    """
    checkpoint_table = tables.consumed_files_table(target)
    start_date, end_date = (
        lit(day).cast("date") for day in (landing.loaded_from, landing.loaded_before)
    )
    covers_start = isnull("loaded_from") | (col("loaded_from") <= start_date)
    covers_end = isnull("loaded_before") | (col("loaded_before") >= end_date)
    consumed = (
        warehouse.read(checkpoint_table).where(covers_start).groupBy(*FILE_COLUMNS)
    )
    progress = consumed.agg(
        bool_or(covers_end).alias("finished"), F.max("loaded_before").alias("reached")
    )
    pending_files = materialize(
        landing.files(feed)
        .join(progress, list(FILE_COLUMNS), "left")
        .where(~is_true(col("finished")))
    )
    new_file_mtime = when(isnull("reached"), col("modified"))
    min_mtime, min_new_mtime, resume_date = pending_files.agg(
        F.min("modified"), F.min(new_file_mtime), F.min("reached")
    ).first()
    df = None if min_mtime is None else landing.rows(feed, modified_from=min_mtime)
    if resume_date is not None:
        is_unread = isnull("load_date") | (col("load_date") >= resume_date)
        df = df.where(
            is_unread
            if min_new_mtime is None
            else is_unread | file_modified_since(min_new_mtime)
        )
    yield df
    warehouse.append(
        checkpoint_table,
        pending_files.withColumns(
            {"loaded_from": start_date, "loaded_before": end_date}
        ),
    )


def get_run_number(warehouse: Warehouse, target: Table) -> int:
    """Return the number of the run currently loading `target`. An interrupted run's number is reused."""
    return warehouse.version(tables.consumed_files_table(target)) + 1
