"""Inject a write failure into the nightly ingestion to verify that the warehouse recovers on restart."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import assert_true, monotonically_increasing_id

from curricle.jobs.ingest import run_ingestion
from curricle.sources.landing import Landing
from curricle.warehouse import Table, Warehouse

_INJECTED_FAILURE_MESSAGE = "write stopped by the restart drill"


def ingest_with_injected_failure(
    landing: Landing, warehouse: Warehouse, stop_in: Table
) -> None:
    """Run the nightly ingestion, forcing the Spark job that writes `stop_in` to fail after its first row."""
    try:
        run_ingestion(
            landing, _FaultInjectingWarehouse(warehouse.spark, warehouse.root, stop_in)
        )
    except Exception as exc:
        if _INJECTED_FAILURE_MESSAGE not in str(exc):
            raise
    else:
        raise RuntimeError(
            f"The run had nothing to write to {stop_in.name}, so it was not stopped"
        )


@dataclass(frozen=True)
class _FaultInjectingWarehouse(Warehouse):
    stop_in: Table

    def _write(self, table: Table, rows: DataFrame, output_dir: str) -> None:
        if table is not self.stop_in:
            return super()._write(table, rows, output_dir)
        first_row_assertion = assert_true(
            monotonically_increasing_id() == 0, _INJECTED_FAILURE_MESSAGE
        )
        super()._write(table, rows.where(first_row_assertion.isNull()), output_dir)
        raise RuntimeError(_INJECTED_FAILURE_MESSAGE)
