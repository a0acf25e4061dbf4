"""Select the first or last rows per key.

Spark optimizes a filter on `row_number` into a window group limit that each map task applies before the shuffle.
Each task therefore shuffles only its top rows for a hot key, as in a partial aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    n: int,
    rank_column: str = "rank",
) -> DataFrame:
    """Return the first `n` rows per key, numbered from 1 in `rank_column`. Null keys form their own group.

    `keys` and `order` are SQL expressions for the window's PARTITION BY and ORDER BY clauses.
    """
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)}"
    return rows.selectExpr("*", f"row_number() OVER ({window}) AS {rank_column}").where(
        f"{rank_column} <= {n}"
    )


def earliest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the earliest row per key according to `order`."""
    return top_n_per_key(rows, keys, order, 1, "_rank").drop("_rank")


def newest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the latest row per key according to `order`."""
    return earliest_per_key(rows, keys, [f"{column} DESC" for column in order])
