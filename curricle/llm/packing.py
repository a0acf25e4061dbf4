"""Pack tokenized pieces into training sequences using best-fit vector bin packing.

A sequence has three capacities: tokens, documents, and attention cost (the sum of its pieces' squared lengths).
Pieces are assigned longest first, each to the best-fitting sequence that satisfies all three limits
(Panigrahy et al., "Heuristics for Vector Bin Packing", 2011).
"""

from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from curricle.session import materialize_as_parquet


@dataclass(frozen=True)
class PackingConfig:
    """Per-sequence capacity limits and the heuristic used to select a sequence.

    attention: limit on the sum of squared lengths; defaults to the cost of one piece that fills the sequence.
    weights: weights for tokens, documents and attention cost, each normalized by its capacity.
    rule: 'norm' selects the sequence left with the smallest weighted residual norm; 'dot' selects the one whose
        residual has the largest weighted dot product with the piece.
    """

    tokens: int = 2048
    documents: int = 256
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 1e-6, 1e-6)
    rule: Literal["norm", "dot"] = "norm"

    @property
    def limits(self) -> np.ndarray:
        return np.array(
            [self.tokens, self.documents, self.attention or self.tokens**2], np.int64
        )


def pack_pieces(
    pieces: DataFrame,
    config: PackingConfig = PackingConfig(),
    pieces_per_task: int = 8192,
) -> DataFrame:
    """Pack `pieces` by `length`, adding a `sequence_id` and an `offset`. Each sequence is filled contiguously from 0.

    Pieces are hash-partitioned into groups of about `pieces_per_task`, so each group follows the corpus's length
    distribution and no source or run of duplicates causes skew. Each group adds at most one partly filled sequence.

    Every row is packed, including duplicates. A null length counts as 0, and a piece that exceeds a capacity
    gets its own sequence. Ties go to the oldest sequence.
    """
    row = struct(
        *(pieces[f"`{name}`"] for name in pieces.drop("sequence_id", "offset").columns)
    )
    indexed = materialize_as_parquet(
        pieces.select(
            row.alias("piece"), monotonically_increasing_id().alias("number")
        ),
        "pieces",
    )
    num_groups = max(1, -(-indexed.count() // pieces_per_task))

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("number")
        lengths = (
            group["piece"]
            .combine_chunks()
            .field("length")
            .fill_null(0)
            .to_numpy()
            .astype(np.int64)
        )
        sequence_ids, offsets = best_fit(lengths, config)
        base_id = group["group"][0].as_py() << 24
        return pa.table(
            {
                "piece": group["piece"],
                "sequence_id": base_id + sequence_ids,
                "offset": offsets,
            }
        )

    added_fields = [StructField(name, LongType()) for name in ("sequence_id", "offset")]
    grouped = indexed.withColumn(
        "group", pmod(xxhash64("number"), lit(num_groups))
    ).groupBy("group")
    packed = grouped.applyInArrow(
        pack_group, StructType([indexed.schema["piece"], *added_fields])
    )
    return packed.select("piece.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the pieces' `ids` for each `sequence_id` and collect the `offsets` at which attention resets."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return sequences.select(
        "sequence_id", token_ids.alias("ids"), col("pieces.offset").alias("offsets")
    )


def best_fit(
    lengths: np.ndarray, config: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Run best-fit decreasing and return each piece's zero-based sequence ID and offset."""
    limits = config.limits
    scales = np.array(config.weights) / limits.astype(float) ** 2
    demands = np.column_stack([lengths, np.ones_like(lengths), lengths**2])
    residuals = np.tile(limits[:, None], len(lengths))
    sequence_ids = np.zeros_like(lengths)
    offsets = np.zeros_like(lengths)
    num_sequences = 0
    for piece_index in np.argsort(-lengths, kind="stable"):
        demand = demands[piece_index]
        feasible = np.flatnonzero(
            (residuals[:, :num_sequences] >= demand[:, None]).all(axis=0)
        )
        if not len(feasible):
            sequence_id = num_sequences
            num_sequences = num_sequences + 1
        elif config.rule == "dot":
            # Avoid matmul: it may round identical columns differently, so a tie might not go to the oldest sequence.
            sequence_id = feasible[
                np.argmax(
                    ((scales * demand)[:, None] * residuals[:, feasible]).sum(axis=0)
                )
            ]
        else:
            sequence_id = feasible[
                np.argmin(
                    scales
                    @ (residuals[:, feasible] - demand[:, None]).astype(float) ** 2
                )
            ]
        sequence_ids[piece_index], offsets[piece_index] = (
            sequence_id,
            limits[0] - residuals[0, sequence_id],
        )
        residuals[:, sequence_id] -= demand
    return sequence_ids, offsets
