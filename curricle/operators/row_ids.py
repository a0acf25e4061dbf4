"""Generate ordered row ids with a distributed sort, avoiding an unpartitioned window."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from curricle.session import materialize


def increasing_ids(rows: DataFrame, order: Sequence[str], after: int = 0) -> DataFrame:
    """Add a unique `id` greater than `after` that increases with `order`. Like a database sequence, it may have gaps."""
    return rows.orderBy(*order).withColumn(
        "id", monotonically_increasing_id() + (after + 1)
    )


def gapless_ids(rows: DataFrame, order: Sequence[str], after: int = 0) -> DataFrame:
    """Add a consecutive `id` following `order`, starting at `after + 1`.

    The sorted rows are materialized once to keep their partitioning stable. Each partition's ids are then offset
    to continue from the previous partition; only one summary row per partition is collected to the driver.
    """
    sorted_rows = materialize(
        increasing_ids(rows, order).withColumn("_partition", spark_partition_id())
    )
    partition_stats = sorted(
        sorted_rows.groupBy("_partition").agg(F.min("id"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    for partition_id, first_id, row_count in partition_stats:
        offsets[partition_id] = after + 1 - first_id
        after += row_count
    offset = get(
        from_json(lit(json.dumps(offsets)), "array<bigint>"), col("_partition")
    )
    return sorted_rows.withColumn("id", col("id") + offset).drop("_partition")
