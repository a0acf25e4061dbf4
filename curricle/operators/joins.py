"""Joins that tolerate heavy key skew on the left side."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from curricle.session import materialize

MAX_BROADCAST_KEYS = 1_000_000

_NOOP_COALESCE_PARTITIONS = 10_000_000


class KeySet:
    """Materialized, counted rows whose keys are used to filter a large table before any shuffle.

    Adaptive query execution (AQE) only detects a small join side after shuffling both, so the count is taken up
    front. Up to `MAX_BROADCAST_KEYS` keys are broadcast; larger batches justify the cost of a shuffle.
    """

    def __init__(self, rows: DataFrame, *keys: str):
        self.rows = materialize(rows)
        self._keys = list(keys or rows.columns)
        self.count = self.rows.count()

    @property
    def is_small(self) -> bool:
        """Whether the keys can be broadcast, which avoids shuffling the filtered table."""
        return self.count <= MAX_BROADCAST_KEYS

    @property
    def hinted(self) -> DataFrame:
        """The rows, with a broadcast hint if they are within the broadcast threshold."""
        return broadcast(self.rows) if self.is_small else self.rows

    def cut(self, table: DataFrame) -> DataFrame:
        """Return the rows of `table` whose key is in this set (left semi join)."""
        keys = self.rows.select(*self._keys)
        if not self.is_small:
            return semi_join(table, keys)
        return table.join(broadcast(keys), self._keys, "left_semi")

    def rest(self, table: DataFrame) -> DataFrame:
        """Return the rows of `table` whose key is not in this set (left anti join)."""
        keys = self.rows.select(*self._keys)
        if not self.is_small:
            return anti_join(table, keys)
        return table.join(broadcast(keys), self._keys, "left_anti")


def skew_aware_join(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join in a way that lets AQE split skewed partitions if `table` is too large to broadcast.

    Spark applies its skew join optimization only if both sides come directly from a shuffle, which a table just
    grouped by the join key does not, and if no downstream operator relies on the join's output partitioning.
    """
    keys = [on] if isinstance(on, str) else list(on)
    return _clear_output_partitioning(
        rows.join(_clear_output_partitioning(table), keys, how)
    )


def never_broadcast(table: DataFrame) -> DataFrame:
    """Hint a sort-merge join for JSON or free-text data, whose size Spark badly underestimates from compressed files."""
    return table.hint("merge")


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with a match in `keys`, joining on all of its columns. Nulls never match."""
    return skew_aware_join(rows, keys.distinct(), keys.columns, "left_semi")


def anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with no match in `keys`, joining on all of its columns. Nulls never match."""
    return skew_aware_join(rows, keys.distinct(), keys.columns, "left_anti")


def skew_aware_left_join(parents: DataFrame, children: DataFrame, on: str) -> DataFrame:
    """Left join `parents` to `children`, tolerating heavy key skew in `children`.

    Spark cannot split skewed partitions on the right side of a left join, but it can on either side of an inner
    join. This unions an inner join with the unmatched parents, so both inputs are read twice.
    """
    unmatched_parents = anti_join(parents, children.select(on))
    return skew_aware_join(children, parents, on, "inner").unionByName(
        unmatched_parents, allowMissingColumns=True
    )


def _clear_output_partitioning(rows: DataFrame) -> DataFrame:
    """Hide the output partitioning from the planner with a no-op coalesce that moves no data."""
    return rows.coalesce(_NOOP_COALESCE_PARTITIONS)
