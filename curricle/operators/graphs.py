"""Graph algorithms as iterative joins. Each iteration is materialized, so executor loss costs at most one iteration."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    coalesce,
    col,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode_outer,
    when,
)

from curricle.operators.joins import KeySet, skew_aware_join
from curricle.session import materialize, materialize_as_parquet

_PARTS_PER_MERGE = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with the smallest node in its `component`, given a two-column edge list.

    The smallest node itself is omitted. Alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), until each component is a star. The iteration
    count grows logarithmically with component size, and the edge count never increases.
    """
    endpoints = edges.columns
    ordered = edges.select(
        greatest(*endpoints).alias("high"), least(*endpoints).alias("low")
    )
    edges = _materialize_edges(ordered.withColumn("moved", lit(True)))
    while not edges.where("moved").isEmpty():
        edges = _small_star(_large_star(edges))
    return edges.select(col("high").alias("node"), col("low").alias("component"))


def earliest_stages(nodes: DataFrame) -> DataFrame:
    """Return each `id` with its dependency count (`needed`) and earliest `stage`.

    `needs` and `gives` are arrays of the distinct items a node requires and provides. Nodes without dependencies
    have stage 0. Others get the first stage at which earlier stages provide all their dependencies, or null if
    that never happens. Nodes are materialized once. Each iteration filters to the newly satisfied dependencies
    before any shuffle and writes only those, so each dependency is written once regardless of chain length.
    """
    nodes = materialize_as_parquet(
        nodes.withColumn("needed", array_size("needs").cast("bigint")), "nodes"
    )
    # A node without dependencies gets one row with a null item. Only a node's first row carries `gives`.
    dependencies = nodes.select(
        "id", "needed", "gives", posexplode_outer("needs").alias("place", "item")
    )
    dependencies = dependencies.select(
        "id", "needed", "item", expr("if(place > 0, NULL, gives) AS gives")
    )
    newly_satisfied = KeySet(
        dependencies.where(isnull("item")).withColumn("stage", lit(0)), "id"
    )
    satisfied = _CompactingUnion(newly_satisfied.rows)
    provided = _CompactingUnion(dependencies.select("item").limit(0))
    for stage in count(1):
        candidates = _get_resolved_nodes(
            newly_satisfied.cut(satisfied.rows)
        ).selectExpr("explode(gives) AS item", "true AS new")
        item_flags = (
            candidates.union(provided.rows.selectExpr("item", "false"))
            .groupBy("item")
            .agg(F.min("new").alias("new"))
        )
        new_items = KeySet(item_flags.where("new").select("item"))
        if not new_items.count:
            break
        newly_satisfied = KeySet(
            new_items.cut(dependencies).withColumn("stage", lit(stage)), "id"
        )
        provided.add(new_items.rows)
        satisfied.add(newly_satisfied.rows)
    return nodes.select("id", "needed").join(
        _get_resolved_nodes(satisfied.rows).select("id", "stage"), "id", "left"
    )


def _get_resolved_nodes(satisfied: DataFrame) -> DataFrame:
    max_exprs = (F.max(name).alias(name) for name in ("stage", "gives"))
    return (
        satisfied.groupBy("id", "needed")
        .agg(F.count("item").alias("met"), *max_exprs)
        .where("met = needed")
    )


class _CompactingUnion:
    """A union of materialized DataFrames that uses tiered compaction to keep the query plan small."""

    def __init__(self, first: DataFrame):
        self._parts = [(0, first)]

    @property
    def rows(self) -> DataFrame:
        return reduce(DataFrame.unionByName, (part for _, part in self._parts))

    def add(self, part: DataFrame, tier: int = 0) -> None:
        self._parts.append((tier, part))
        tier_parts = [rows for part_tier, rows in self._parts if part_tier == tier]
        if len(tier_parts) == _PARTS_PER_MERGE:
            del self._parts[-len(tier_parts) :]
            self.add(
                materialize(
                    reduce(DataFrame.unionByName, tier_parts).hint("rebalance")
                ),
                tier + 1,
            )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's lowest neighbour, if it has a lower one."""
    joined = skew_aware_join(
        edges, _lowest_neighbours(edges).withColumnRenamed("high", "low"), "low"
    )
    return _materialize_edges(
        joined.select(
            "high",
            coalesce("lowest", "low").alias("low"),
            isnotnull("lowest").alias("moved"),
        )
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the lowest of them."""
    is_rewired = col("low") != col("lowest")
    return _materialize_edges(
        skew_aware_join(edges, _lowest_neighbours(edges), "high").select(
            when(is_rewired, col("low")).otherwise(col("high")).alias("high"),
            col("lowest").alias("low"),
            (col("moved") | is_rewired).alias("moved"),
        )
    )


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _materialize_edges(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.where(col("high") != col("low"))
    return materialize(
        without_self_loops.groupBy("high", "low").agg(bool_or("moved").alias("moved"))
    )
