"""Corpus-wide tables keyed by 64-bit features, and per-document aggregation over those tables.

Each document has hundreds of features, so exploding them into rows would multiply the size of the corpus. Instead,
tasks pre-aggregate their counts and look up frequent features in memory.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, floor, log2

from curricle.llm.arrays import KeyIndex, Ragged, to_struct_array, count_by_key
from curricle.llm.texts import document_key, map_texts, text_chunks, text_or_empty
from curricle.operators.joins import skew_aware_join
from curricle.session import broadcast_value, materialize_as_parquet

Counts = tuple[np.ndarray, np.ndarray]

_MAX_BUFFERED_COUNTS = 1 << 21


def count_features(
    rows: DataFrame, count_chunk: Callable[[pa.RecordBatch], Counts]
) -> DataFrame:
    """Apply `count_chunk` to each chunk of `rows` and return the total `count` per `key`. Requires a `text` column."""

    def merge_counts(partial_counts: list[Counts]) -> Counts:
        return count_by_key(
            *(np.concatenate(column) for column in zip(*partial_counts, strict=True))
        )

    def to_record_batch(counts: Counts) -> pa.RecordBatch:
        return pa.record_batch(
            [column.astype(np.int64) for column in counts], ["key", "count"]
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts: list[Counts] = []
        for chunk in text_chunks(batches):
            partial_counts.append(count_chunk(chunk))
            if sum(len(keys) for keys, _ in partial_counts) > _MAX_BUFFERED_COUNTS:
                partial_counts = [merge_counts(partial_counts)]
                if len(partial_counts[0][0]) > _MAX_BUFFERED_COUNTS // 2:
                    yield to_record_batch(partial_counts.pop())
        if partial_counts:
            yield to_record_batch(merge_counts(partial_counts))

    return (
        rows.mapInArrow(count_partition, "key long, count long")
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
    )


def most_frequent(counts_df: DataFrame, limit: int) -> pa.Table:
    """Return at most `limit` rows of `counts_df` with the highest `count`.

    The cutoff comes from a histogram of at most 1,024 logarithmic buckets, which avoids a global sort.
    """
    bucket_col = floor(16 * log2(col("count") + 1))
    cumulative_rows, cutoff = 0, -1
    for bucket, row_count in sorted(
        counts_df.groupBy(bucket_col).agg(count("*")).collect(), reverse=True
    ):
        cumulative_rows += row_count
        if cumulative_rows > limit:
            cutoff = bucket
            break
    return counts_df.where(bucket_col > cutoff).toArrow()


def sum_over_features(
    docs: DataFrame,
    extract_features: Callable[[pa.Array], Ragged],
    lookup_df: DataFrame,
    max_broadcast_rows: int,
) -> DataFrame:
    """For each `document`, count its `features` and sum each value column of `lookup_df` over them.

    `lookup_df` must have a row for every feature in `docs`: its `key`, its `count` in `docs`, and numeric values.
    The most frequent features are broadcast. The remaining, rare features are looked up with a skew-aware join.
    """
    value_cols = [name for name in lookup_df.columns if name not in ("key", "count")]
    frequent_features = most_frequent(lookup_df, max_broadcast_rows)
    value_arrays = {
        name: np.append(frequent_features[name].to_numpy(), 0.0) for name in value_cols
    }
    broadcast_lookup = broadcast_value(
        docs.sparkSession, (KeyIndex(frequent_features["key"].to_numpy()), value_arrays)
    )

    def sum_frequent_features(texts: pa.Array) -> pa.Array:
        index, values = broadcast_lookup.value
        features = extract_features(texts)
        positions = index.find(features.values)
        sums = {
            name: features.with_values(values[name][positions]).sums()
            for name in value_cols
        }
        return to_struct_array(
            features=features.sizes,
            rare=features.where(positions < 0).to_lists(),
            **sums,
        )

    return_schema = "features long, rare array<long>, " + ", ".join(
        f"{name} double" for name in value_cols
    )
    sums_df = docs.select(
        document_key(),
        map_texts(sum_frequent_features, return_schema, text_or_empty()).alias("sums"),
    )
    partial_sums_df = materialize_as_parquet(
        sums_df.select("document", "sums.*").dropDuplicates(["document"]),
        "feature-sums",
    )
    rare_keys_df = partial_sums_df.select("document", explode("rare").alias("key"))
    rare_values_df = skew_aware_join(
        rare_keys_df, lookup_df.drop("count").hint("merge"), "key", "inner"
    ).drop("key")
    combined_df = partial_sums_df.drop("rare").unionByName(
        rare_values_df, allowMissingColumns=True
    )
    return combined_df.groupBy("document").agg(
        *(F.sum(name).alias(name) for name in ["features", *value_cols])
    )
