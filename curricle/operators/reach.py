"""Count the distinct targets reachable from each source through two many-to-many bridge tables.

Joining the bridges directly produces the Cartesian product of each intermediate node's sources and targets. That is
done only for nodes with a low degree on at least one side, so the output is linear in the bridge sizes. *Hubs* have
a high degree on both sides. Sources with the same hub set reach the same targets through it, and targets with the
same hub set are reached together, so both sides are grouped by hub set before joining on hubs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    ceil,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    sort_array,
    xxhash64,
)

from curricle.functions.scalars import is_true
from curricle.operators.joins import semi_join, skew_aware_join, anti_join
from curricle.session import materialize

_ROWS_PER_TILE = 1024


def count_reachable_targets(
    sources: DataFrame, targets: DataFrame, hub_threshold: int = 16
) -> DataFrame:
    """Return each source `id` with its count of reachable targets (`reached`), omitting sources with none.

    Both bridges must hold distinct (id, node) pairs. A hub's source and target counts both exceed `hub_threshold`.
    """
    sources, targets = sources.toDF("id", "node"), targets.toDF("id", "node")
    degrees = (side.groupBy("node").count() for side in (sources, targets))
    hubs = materialize(
        semi_join(
            *(
                side.where(col("count") > hub_threshold).select("node")
                for side in degrees
            )
        )
    )
    source_hubs, target_hubs = (
        _collect_hubs_by_id(side, hubs) for side in (sources, targets)
    )

    source_groups, target_groups = (
        materialize(_group_by_hub_set(side)) for side in (source_hubs, target_hubs)
    )
    group_pairs = _tiled_join(
        source_groups.select("id", explode("hubs").alias("node")),
        target_groups.select(
            col("id").alias("target"), "members", explode("hubs").alias("node")
        ),
    )
    group_counts = (
        group_pairs.groupBy("id")
        .agg(F.sum("members").alias("reached"))
        .join(source_groups, "id")
        .select("hubs", "reached")
    )
    hub_reach = skew_aware_join(source_hubs, group_counts, "hubs", "inner").select(
        "id", "reached"
    )

    pairs = _tiled_join(
        anti_join(sources, hubs),
        anti_join(targets, hubs).withColumnRenamed("id", "target"),
    )
    pairs = skew_aware_join(
        skew_aware_join(pairs, source_hubs, "id"),
        target_hubs.toDF("target", "target_hubs"),
        "target",
    )
    non_hub_reach = pairs.where(~is_true(arrays_overlap("hubs", "target_hubs"))).select(
        "id", lit(1)
    )
    return (
        hub_reach.union(non_hub_reach)
        .groupBy("id")
        .agg(F.sum("reached").alias("reached"))
    )


def _collect_hubs_by_id(bridge: DataFrame, hubs: DataFrame) -> DataFrame:
    return materialize(
        semi_join(bridge, hubs)
        .groupBy("id")
        .agg(sort_array(collect_list("node")).alias("hubs"))
    )


def _group_by_hub_set(hubs_by_id: DataFrame) -> DataFrame:
    return hubs_by_id.groupBy("hubs").agg(
        F.min("id").alias("id"), count("*").alias("members")
    )


def _tiled_join(sources: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the distinct pairs that share a `node`, salting the targets and replicating the sources per salt."""
    salt_counts = targets.groupBy("node").agg(
        ceil(count("*") / _ROWS_PER_TILE).alias("tiles")
    )
    salted = skew_aware_join(targets, salt_counts, "node", "inner").withColumn(
        "tile", pmod(xxhash64("target"), col("tiles"))
    )
    all_salts = explode(sequence(lit(0), col("tiles") - 1))
    replicated = skew_aware_join(sources, salt_counts, "node", "inner").withColumn(
        "tile", all_salts
    )
    join_keys = ["node", "tiles", "tile"]
    return (
        skew_aware_join(replicated, salted, join_keys, "inner")
        .drop(*join_keys)
        .distinct()
    )
