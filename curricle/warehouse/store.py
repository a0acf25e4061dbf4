"""Typed Parquet tables with atomic commits, stored as one directory per load.

Plain Parquet supports neither overwrites during reads nor isolation of partial appends. Every write
therefore goes to a new numbered directory and is then committed by creating one empty marker file:

    <root>/stg/op_dir/load=7/part-....parquet
    <root>/stg/op_dir/load=7/_published.append.<delivery>

Readers see only committed loads. Nothing is renamed or deleted, so this is safe on object stores, and a
running query keeps reading the snapshot it started with. Each table supports only one writer at a time.
"""

import hashlib
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit
from pyspark.sql.types import StructType

from curricle.operators.constraints import find_duplicate_keys
from curricle.operators.joins import MAX_BROADCAST_KEYS, KeySet, skew_aware_join
from curricle.operators.row_ids import gapless_ids, increasing_ids
from curricle.session import new_scratch_path
from curricle.sources.files import HadoopPath

_APPEND = "append"
_REPLACE = "replace"
_UPSERT = "upsert"
_FOLD = "fold"
_KEYED_WRITE_MODES = (_UPSERT, _FOLD)
_COMMIT_MARKER_PATTERN = re.compile(r"/load=(\d+)/_published\.(\w+)\.(\w+)$")

# Compaction thresholds. Readers list every active load and resolve upserts with a join, so both counts are bounded.
LOADS_PER_REWRITE = 256
UPSERTS_PER_REWRITE = 16
_FOLDERS_PER_LISTING = 32


class ConstraintError(ValueError):
    """Raised when a write violates the table's schema or constraints."""


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition.

    name: `<layer>.<table>`.
    columns: the schema as a DDL string.
    key: the business key columns, which upserts match on.
    unique: whether to reject a load that contains duplicate keys.
    id_order: the sort columns for assigning the surrogate `id` to new rows, if the table has one.
    gapless: whether those ids are consecutive, which costs an extra pass over the new rows.
    max_lengths: the string length limits of the dashboard's database, by column.
    """

    name: str
    columns: str
    key: tuple[str, ...] = ()
    unique: bool = False
    id_order: tuple[str, ...] = ()
    gapless: bool = False
    max_lengths: Mapping[str, int] = field(default_factory=dict)

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame that Catalyst knows is empty, so joins to it are optimized away on the initial load."""
        null_struct = lit(None).cast(StructType.fromDDL(self.columns))
        return spark.range(1).select(null_struct.alias("row")).select("row.*").limit(0)


class _Load(NamedTuple):
    number: int
    mode: str
    delivery: str


@dataclass(frozen=True)
class Warehouse:
    """Reads and writes the tables under one root directory."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the session's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def declare(self, *tables: Table) -> None:
        """Create the tables that are absent, and refuse one that was created with other columns."""
        for table in tables:
            ddl_path = HadoopPath(self.spark, f"{self._folder(table)}/_columns.ddl")
            if not ddl_path.exists():
                ddl_path.create(table.columns)
            elif ddl_path.read_text() not in ("", table.columns):
                raise ConstraintError(
                    f"{table.name} exists with other columns: {ddl_path.read_text()}"
                )

    def read(self, table: Table, only: KeySet | None = None) -> DataFrame:
        """Read the current snapshot (empty before the first commit), optionally filtered to the keys in `only`."""
        loads = self._live_loads(table)
        if not loads:
            return table.empty(self.spark)
        rows = self._scan(table, loads, only)
        upserts = [load for load in loads[1:] if load.mode in _KEYED_WRITE_MODES]
        if not upserts:
            return rows.drop("load")
        latest_loads = (
            self._scan(table, upserts, only)
            .groupBy(*table.key)
            .agg(F.max("load").alias("_since"))
        )
        if only is None and latest_loads.count() <= MAX_BROADCAST_KEYS:
            latest_loads = broadcast(latest_loads)
        current = skew_aware_join(rows, latest_loads, table.key).where(
            col("load") >= coalesce("_since", "load")
        )
        return current.select(*rows.columns).drop("load")

    def append(self, table: Table, rows: DataFrame, delivery_id: str = "") -> None:
        """Append rows, assigning surrogate ids if needed. Idempotent when `delivery_id` is given."""
        if not (delivery_id and self.has_loaded(table, delivery_id)):
            self.prepare_append(table, rows, delivery_id)()

    def prepare_append(
        self, table: Table, rows: DataFrame, delivery_id: str = ""
    ) -> Callable[[], None]:
        """Stage an append and return its commit function, which must be called before the table's next write.

        This allows several tables to be written in parallel and committed in a fixed order.
        """
        needs_ids = table.id_order and "id" not in rows.columns
        marker = self._prepare(
            table,
            self.numbered(table, rows) if needs_ids else rows,
            _APPEND,
            delivery_id,
        )

        def commit() -> None:
            self._publish(marker)
            self._rewrite_if_piled_up(table)

        return commit

    def append_unseen(
        self, table: Table, rows: DataFrame, join_key: str, delivery_id: str = ""
    ) -> None:
        """Append the rows whose `join_key` value is not already in the table."""
        self.append(
            table, rows.join(self.read(table), join_key, "left_anti"), delivery_id
        )

    def replace(self, table: Table, rows: DataFrame, delivery_id: str = "") -> None:
        """Overwrite the table with `rows`, which may be derived from it. Idempotent when `delivery_id` is given."""
        if not (delivery_id and self.has_loaded(table, delivery_id)):
            self._publish(self._prepare(table, rows, _REPLACE, delivery_id))

    def upsert(self, table: Table, rows: DataFrame) -> None:
        """Upsert `rows`, replacing all stored rows with matching keys without rewriting the others."""
        self._publish(self._prepare(table, rows, _UPSERT))
        self._rewrite_if_piled_up(table)

    def numbered(self, table: Table, rows: DataFrame) -> DataFrame:
        """Assign surrogate ids to new rows, continuing from the highest stored id."""
        max_id = (
            self.read(table).agg(F.max("id")).first()[0]
            if self.version(table)
            else None
        )
        return (gapless_ids if table.gapless else increasing_ids)(
            rows, table.id_order, max_id or 0
        )

    def version(self, table: Table) -> int:
        """Return the latest committed load number, or 0 if there is none."""
        return next((load.number for load in self._newest_first(table)), 0)

    def has_loaded(self, table: Table, delivery_id: str) -> bool:
        """Return whether the delivery has been committed to the table."""
        attempts = self._load_numbers(self._attempts_folder(table, delivery_id))
        return any(
            load.delivery == _hash_delivery_id(delivery_id)
            for load in self._published(table, attempts)
        )

    def obsolete_folders(self, table: Table) -> list[str]:
        """List superseded and aborted load directories, which a retention job may delete once their readers finish."""
        active = {load.number for load in self._live_loads(table)}
        candidates = [
            number for number in self._started(table) if number < max(active, default=0)
        ]
        return [
            self._load_folder(table, number)
            for number in candidates
            if number not in active
        ]

    def _rewrite_if_piled_up(self, table: Table) -> None:
        """Compact the table once it reaches either compaction threshold.

        Upserts are merged into one load. The whole table is rewritten only if they hold at least half of the
        stored rows or there are too many loads.
        """
        loads = self._live_loads(table)
        upserts = [load for load in loads if load.mode in _KEYED_WRITE_MODES]
        if len(loads) < LOADS_PER_REWRITE and len(upserts) < UPSERTS_PER_REWRITE:
            return
        too_many_loads = len(loads) >= LOADS_PER_REWRITE
        if (
            too_many_loads
            or 2 * self._scan(table, upserts).count()
            >= self._scan(table, loads).count()
        ):
            self.replace(table, self.read(table))
        else:
            upserted_keys = KeySet(
                self._scan(table, upserts).select(*table.key).distinct()
            )
            self._publish(self._prepare(table, self.read(table, upserted_keys), _FOLD))

    def _publish(self, marker: HadoopPath) -> None:
        marker.create()

    def _prepare(
        self, table: Table, rows: DataFrame, mode: str, delivery_id: str = ""
    ) -> HadoopPath:
        """Write and validate a load without committing it, and return the path of its commit marker."""
        self.declare(table)
        number = max(self._started(table), default=0) + 1
        load_dir = self._load_folder(table, number)
        self._write(table, rows, load_dir)
        if table.unique:
            written_df = self.spark.read.schema(table.columns).parquet(load_dir)
            if duplicates := find_duplicate_keys(written_df, table.key).take(1):
                raise ConstraintError(
                    f"{table.name} would repeat a key: {duplicates[0].asDict()}"
                )
        if delivery_id:
            HadoopPath(
                self.spark, f"{self._attempts_folder(table, delivery_id)}/load={number}"
            ).touch()
        return HadoopPath(
            self.spark, f"{load_dir}/_published.{mode}.{_hash_delivery_id(delivery_id)}"
        )

    def _write(self, table: Table, rows: DataFrame, load_dir: str) -> None:
        schema = StructType.fromDDL(table.columns)
        rows.select(*schema.names).to(schema).write.parquet(
            load_dir, compression="zstd"
        )

    def _scan(
        self, table: Table, loads: list[_Load], only: KeySet | None = None
    ) -> DataFrame:
        reader = self.spark.read.schema(f"{table.columns}, load int").option(
            "basePath", self._folder(table)
        )
        rows = reader.parquet(
            *(self._load_folder(table, load.number) for load in loads)
        )
        return rows if only is None else only.cut(rows).select(*rows.columns)

    def _live_loads(self, table: Table) -> list[_Load]:
        """Return the active loads: those from the last overwrite onward, excluding upserts compacted since."""
        active, compacted = [], False
        for load in self._newest_first(table):
            if not (compacted and load.mode in _KEYED_WRITE_MODES):
                active.append(load)
            if load.mode == _REPLACE:
                break
            compacted |= load.mode == _FOLD
        return active[::-1]

    def _newest_first(self, table: Table) -> Iterator[_Load]:
        """Yield committed loads, newest first. Directories are listed in lazy batches, so old ones are rarely read."""
        numbers = self._started(table)[::-1]
        for offset in range(0, len(numbers), _FOLDERS_PER_LISTING):
            yield from reversed(
                self._published(table, numbers[offset : offset + _FOLDERS_PER_LISTING])
            )

    def _published(self, table: Table, numbers: Sequence[int]) -> list[_Load]:
        if not numbers:
            return []
        pattern = (
            f"{self._folder(table)}/load={{{','.join(map(str, numbers))}}}/_published.*"
        )
        parts = (
            _COMMIT_MARKER_PATTERN.search(marker).groups()
            for marker in HadoopPath(self.spark, pattern).matches()
        )
        return sorted(
            _Load(int(number), mode, delivery_hash)
            for number, mode, delivery_hash in parts
        )

    def _started(self, table: Table) -> list[int]:
        return self._load_numbers(self._folder(table))

    def _load_numbers(self, base_dir: str) -> list[int]:
        return sorted(
            int(path.rpartition("=")[2])
            for path in HadoopPath(self.spark, f"{base_dir}/load=*").matches()
        )

    def _attempts_folder(self, table: Table, delivery_id: str) -> str:
        """Return the directory that indexes a delivery's write attempts, which avoids searching all loads."""
        return f"{self._folder(table)}/_deliveries/{_hash_delivery_id(delivery_id)}"

    def _folder(self, table: Table) -> str:
        return f"{self.root}/{table.name.replace('.', '/')}"

    def _load_folder(self, table: Table, number: int) -> str:
        return f"{self._folder(table)}/load={number}"


def _hash_delivery_id(delivery_id: str) -> str:
    return hashlib.sha256(delivery_id.encode()).hexdigest()[:16]
