"""An exact Jaccard similarity self-join that avoids an all-pairs comparison.

Uses the prefix and positional filters of Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection" (2008). With each set's items sorted by ascending frequency, two similar sets must share an item in
their prefixes. Candidates are therefore generated from rare items, and an item present in nearly all sets
generates none. Identical sets are deduplicated into one group before the search.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    ceil,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    xxhash64,
)

from curricle.operators.joins import skew_aware_join
from curricle.session import materialize, get_shuffle_partitions

# A join key with more rows than this on the right side is salted across multiple tasks.
_ROWS_PER_TILE = 256


def find_similar_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Find all pairs with Jaccard similarity >= `threshold`, given a unique `id` and an array of distinct `items`.

    Returns `id_a` < `id_b`, the number of `shared` items and the `similarity`. Empty sets never match.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}"
        )
    sets = materialize(sets.select("id", sort_array("items").alias("items"))).where(
        array_size("items") > 0
    )
    groups = materialize(
        sets.groupBy("items").agg(
            F.min("id").alias("group"), count("*").alias("copies")
        )
    )

    self_pairs = groups.where(col("copies") > 1).select(
        col("group").alias("group_a"), col("group").alias("group_b")
    )
    candidates = _find_candidate_pairs(groups, threshold).unionByName(self_pairs)
    intersection_size = array_size(array_intersect("items_a", "items_b")).cast("bigint")
    union_size = array_size("items_a") + array_size("items_b") - col("shared")
    matches = (
        candidates.join(_suffix_columns(groups, "a"), "group_a")
        .join(_suffix_columns(groups, "b"), "group_b")
        .withColumn("shared", intersection_size)
        .where(_meets_ratio(col("shared"), threshold, union_size))
        .select(
            "group_a",
            "group_b",
            "copies_b",
            "shared",
            (col("shared") / union_size).alias("similarity"),
        )
    )

    members = sets.join(groups, "items").drop("items")
    left_expanded = matches.join(_suffix_columns(members, "a"), "group_a")
    pairs = _tiled_join(
        left_expanded,
        _suffix_columns(members, "b"),
        "group_b",
        rows_per_key="copies_b",
        spread_by="id_b",
    )
    return pairs.where(
        (col("group_a") != col("group_b")) | (col("id_a") < col("id_b"))
    ).select(
        least("id_a", "id_b").alias("id_a"),
        greatest("id_a", "id_b").alias("id_b"),
        "shared",
        "similarity",
    )


def _find_candidate_pairs(groups: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the group pairs that pass the prefix and positional filters and so may reach the threshold."""
    items = groups.select(
        "group",
        array_size("items").cast("bigint").alias("size"),
        explode("items").alias("item"),
    )
    item_frequencies = items.groupBy("item").agg(count("*").alias("holders"))
    # Ranking by descending frequency gives the suffix length in rarest-first order, including the current item.
    remaining = row_number().over(
        Window.partitionBy("group").orderBy(desc("holders"), "item")
    )
    prefixes = materialize(
        skew_aware_join(items, item_frequencies, "item")
        .withColumn("remaining", remaining.cast("bigint"))
        .where(
            (col("holders") > 1)
            & _meets_ratio(col("remaining"), threshold, col("size"))
        )
    )
    # The intersection of two similar sets is at least this fraction of the sum of their sizes.
    overlap_ratio = threshold / (1 + threshold)
    short_prefixes = prefixes.where(
        _meets_ratio(col("remaining"), overlap_ratio, 2 * col("size"))
    )
    common_columns = ("item", "holders")
    return (
        _tiled_join(
            _suffix_columns(short_prefixes, "a", *common_columns),
            _suffix_columns(prefixes, "b", *common_columns),
            "item",
            "holders",
            "group_b",
        )
        .where(array("size_a", "group_a") < array("size_b", "group_b"))
        .where(
            _meets_ratio(
                least("remaining_a", "remaining_b"),
                overlap_ratio,
                col("size_a") + col("size_b"),
            )
        )
        .select("group_a", "group_b")
        .distinct()
    )


def _tiled_join(
    left: DataFrame, right: DataFrame, key: str, rows_per_key: str, spread_by: str
) -> DataFrame:
    """Run a salted inner join for keys with high fan-out, which adaptive query execution cannot predict."""
    salt_count = ceil(col(rows_per_key) / _ROWS_PER_TILE)
    num_partitions = get_shuffle_partitions(left.sparkSession)
    replicated = left.withColumn(
        "_tile", explode(sequence(lit(0), salt_count - 1))
    ).repartition(num_partitions, key, "_tile")
    salted = right.withColumn("_tile", pmod(xxhash64(spread_by), salt_count)).drop(
        rows_per_key
    )
    return replicated.join(salted, [key, "_tile"]).drop("_tile")


def _meets_ratio(value: Column, ratio: Fraction, total: Column) -> Column:
    """Check `value >= ratio * total` with integer arithmetic, so rounding never drops a pair at the threshold."""
    return value * ratio.denominator >= total * ratio.numerator


def _suffix_columns(rows: DataFrame, suffix: str, *excluded: str) -> DataFrame:
    return rows.toDF(
        *(name if name in excluded else f"{name}_{suffix}" for name in rows.columns)
    )
