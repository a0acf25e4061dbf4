"""Exact Jaccard similarity self-join on word shingles, using R-trees over count vectors.

A single tree over the whole corpus would not fit in one task, and would prune poorly in so many dimensions. The
sets are therefore first grouped into small cells, such that any two similar sets share at least one cell:

1. Identical sets are deduplicated into one node, so exact duplicates are never compared.
2. Similar sets share one of their first shingles under any fixed order (prefix filtering); frequent shingles sort
   last. A shingle's cell id is the smallest node with that shingle in its prefix. Near duplicates therefore share a
   few cells rather than one per shingle, and each pair is assigned to the first cell it shares.
3. Large cells are split into blocks. Each pair of blocks is a tile, processed by one function call.
4. R-trees generate each tile's candidate pairs. Only their shingles are fetched, once per tile, for verification.
5. Each tile emits a link count and a spanning-star edge per node instead of all matching pairs.

Unless link counts are requested, the blocks of a large cell are initially compared only with its first block. This
connects a cluster of near duplicates in linear time. Only the nodes left outside the cell's largest component are
then compared with the whole cell.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from curricle.llm.arrays import (
    KeyIndex,
    Ragged,
    run_starts,
    to_struct_array,
    count_by_key,
    rolling_hashes,
)
from curricle.llm.counting import Counts, count_features, most_frequent
from curricle.llm.rtree import candidate_pairs, meets_jaccard_threshold
from curricle.llm.texts import (
    join_document_results,
    select_documents,
    keyed_texts,
    map_texts,
    word_hashes,
)
from curricle.operators.graphs import connected_components
from curricle.operators.joins import skew_aware_join
from curricle.session import broadcast_value, materialize_as_parquet

_TILE_KEYS = ["cell", "left_block", "right_block"]


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Similarity and partitioning settings for the join. Only the first two fields affect the result.

    shingle_words: words per shingle. A document's set holds its distinct shingles, or one shingle of all its words
        if it is shorter. Words are split on ASCII whitespace, A-Z is lowercased, and shingles compare by 64-bit hash.
    threshold: minimum Jaccard similarity for linking two documents, interpreted as an exact decimal.
    groups: number of dimensions in the count vectors.
    frequent_shingles: number of most frequent shingles to broadcast so that they can be sorted last.
    block_nodes, block_shingles: upper bounds on the average node and shingle counts per block of a large cell.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    groups: int = 256
    frequent_shingles: int = 1 << 20
    block_nodes: int = 512
    block_shingles: int = 1 << 19

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def blocks_for(self, n_nodes: Column, n_shingles: Column) -> Column:
        return ceil(
            greatest(n_nodes / self.block_nodes, n_shingles / self.block_shingles)
        )

    def shingles(self, texts: pa.Array) -> Ragged:
        words = word_hashes(texts)
        counts = np.maximum(words.sizes - self.shingle_words + 1, words.sizes > 0)
        padded = words.padded(0, after=self.shingle_words - 1)
        return (
            padded.with_values(rolling_hashes(padded.values, self.shingle_words))
            .heads(counts)
            .distinct()
        )


def link_documents(
    docs: DataFrame,
    config: JaccardJoinConfig = JaccardJoinConfig(),
    count_links: bool = False,
) -> DataFrame:
    """Add `n_shingles` and `component_id`, the smallest id in each document's connected component.

    `count_links` also adds `n_links`, the exact number of links to other rows. The cost is then quadratic in the
    number of distinct near duplicates in a cluster, distributed across tiles.

    Null texts and texts without words are never linked. Duplicate rows link to each other. A component's id is
    null only if all its document ids are null.
    """
    columns = (
        ["n_shingles", "component_id", "n_links"]
        if count_links
        else ["n_shingles", "component_id"]
    )
    return join_document_results(
        docs, _assign_components(docs, config, count_links).select("document", *columns)
    )


def drop_near_duplicates(
    docs: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each `link_documents` component. Duplicate rows are kept once."""
    return select_documents(
        docs,
        _assign_components(docs, config, count_links=False).where(
            col("document") == col("keeper")
        ),
    )


def _assign_components(
    docs: DataFrame, config: JaccardJoinConfig, count_links: bool
) -> DataFrame:
    """Return `n_shingles`, `component_id`, observed `n_links` and the representative (`keeper`) per `document`."""
    texts = keyed_texts(docs)
    signatures = materialize_as_parquet(
        _compute_signatures(texts, config), "signatures"
    )
    non_empty = signatures.where(col("n_shingles") > 0)
    sort_key = struct(isnull("document.doc_id"), "document")
    nodes = non_empty.groupBy("set_hash").agg(
        F.min("row").alias("node"),
        count("*").alias("copies"),
        F.min(sort_key).alias("first"),
    )
    nodes = materialize_as_parquet(nodes, "nodes")
    node_attrs = non_empty.select(
        col("row").alias("node"), "document", "n_shingles", "counts"
    )
    node_attrs = node_attrs.join(nodes.select("node", "copies").hint("merge"), "node")
    members = materialize_as_parquet(
        _assign_cells(non_empty).join(node_attrs.hint("merge"), "node"), "members"
    )
    links, components = _find_components(members, texts, config, count_links)

    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    labelled = nodes.join(components.hint("merge"), "node", "left").join(
        link_counts.hint("merge"), "node", "left"
    )
    labelled = labelled.withColumn("component", coalesce("component", "node"))
    representatives = labelled.groupBy("component").agg(
        F.min("first")["document"].alias("keeper")
    )
    n_links = col("copies") - 1 + coalesce("links", lit(0))
    set_results = skew_aware_join(
        labelled, representatives.hint("merge"), "component"
    ).select("set_hash", "keeper", n_links.alias("n_links"))
    documents = signatures.select("document", "n_shingles", "set_hash").distinct()
    representative = coalesce("keeper", "document")
    return skew_aware_join(documents, set_results.hint("merge"), "set_hash").select(
        "document",
        "n_shingles",
        representative["doc_id"].alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        representative.alias("keeper"),
    )


def _compute_signatures(texts: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Assign each text a unique `row` id and compute its shingle set's size, hash, count vector and prefix."""

    def count_repeated_shingles(chunk: pa.RecordBatch) -> Counts:
        shingles, counts = count_by_key(config.shingles(chunk["text"]).values)
        return shingles[counts > 1], counts[counts > 1]

    shingle_counts = materialize_as_parquet(
        count_features(texts.select("text"), count_repeated_shingles), "counts"
    )
    frequent = most_frequent(shingle_counts, config.frequent_shingles)
    log_counts = np.append(np.log2(frequent["count"].to_numpy()), 0).astype(np.int64)
    frequency_broadcast = broadcast_value(
        texts.sparkSession, (KeyIndex(frequent["key"].to_numpy()), log_counts)
    )

    def compute_chunk_signatures(chunk: pa.Array) -> pa.Array:
        index, sort_ranks = frequency_broadcast.value
        sets = config.shingles(chunk)
        rows, sizes = sets.rows, sets.sizes
        ordered = sets.values[
            np.argsort(rows * 64 + sort_ranks[index.find(sets.values)], kind="stable")
        ]
        max_missing = (
            sizes * (1 - config.ratio).numerator // (1 - config.ratio).denominator
        )
        flat_indices = rows * config.groups + (sets.values % config.groups).view(
            np.int64
        )
        counts = np.bincount(flat_indices, minlength=len(sets) * config.groups).reshape(
            len(sets), config.groups
        )
        return to_struct_array(
            n_shingles=sizes,
            set_hash=pa.array(
                [xxhash.xxh3_128_digest(sets[row]) for row in range(len(sets))]
            ),
            counts=pa.array(
                [
                    vector.astype(np.min_scalar_type(vector.max())).tobytes()
                    for vector in counts
                ]
            ),
            prefix=sets.with_values(ordered)
            .heads(np.minimum(sizes, max_missing + 1))
            .to_lists(),
        )

    signature = map_texts(
        compute_chunk_signatures,
        "n_shingles long, set_hash binary, counts binary, prefix array<long>",
        col("text"),
    )
    signatures = texts.select("document", signature.alias("signature"))
    return signatures.select(
        "document", monotonically_increasing_id().alias("row"), "signature.*"
    )


def _assign_cells(signatures: DataFrame) -> DataFrame:
    """Return the sorted `cells` of each row that shares a prefix shingle, with at most one cell per shingle."""
    tokens = signatures.select("row", explode("prefix").alias("token"))
    token_stats = tokens.groupBy("token").agg(
        F.min("row").alias("cell"), count("*").alias("rows")
    )
    shared_tokens = token_stats.where(col("rows") > 1).drop("rows")
    memberships = skew_aware_join(tokens, shared_tokens.hint("merge"), "token", "inner")
    return memberships.groupBy(col("row").alias("node")).agg(
        sort_array(collect_set("cell")).alias("cells")
    )


def _find_components(
    members: DataFrame, texts: DataFrame, config: JaccardJoinConfig, count_links: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the first-pass links and the connected components. With `count_links`, that pass covers all tiles."""
    blocked = materialize_as_parquet(_assign_blocks(members, config), "blocks")
    candidates = _find_candidates(
        _replicate_to_tiles(blocked, col("blocks") if count_links else lit(1)), config
    )
    large_cell_members = blocked.where(col("blocks") > 1)
    sets = _fetch_shingle_sets(
        candidates.select("node").union(large_cell_members.select("node")),
        members,
        texts,
        config,
    )
    links = _verify(candidates, sets, config)
    components = connected_components(links.select("node", "hub"))
    if not (count_links or large_cell_members.isEmpty()):
        tiles = _replicate_to_tiles(
            _reassign_blocks(large_cell_members, components, config),
            col("stray_blocks"),
        )
        second_pass_links = _verify(_find_candidates(tiles, config), sets, config)
        if not second_pass_links.isEmpty():
            components = connected_components(
                components.union(second_pass_links.select("node", "hub"))
            )
    return links, components


def _assign_blocks(members: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Assign each member of a multi-node cell a `block` out of the cell's `blocks`, and list its `earlier` cells."""
    memberships = members.select(
        "node",
        "n_shingles",
        "counts",
        "cells",
        posexplode("cells").alias("place", "cell"),
    )
    memberships = memberships.withColumn(
        "earlier", F.slice("cells", 1, col("place"))
    ).drop("cells", "place")
    n_blocks = config.blocks_for(count("*"), F.sum("n_shingles")).alias("blocks")
    cells = (
        memberships.groupBy("cell")
        .agg(count("*").alias("nodes"), n_blocks)
        .where(col("nodes") > 1)
        .drop("nodes")
    )
    return skew_aware_join(
        memberships, cells.hint("merge"), "cell", "inner"
    ).withColumn("block", _node_bucket(col("blocks")))


def _reassign_blocks(
    blocked: DataFrame, components: DataFrame, config: JaccardJoinConfig
) -> DataFrame:
    """Return new block assignments for the cells that contain more than one component.

    Nodes outside the cell's largest component go in the first `stray_blocks` blocks, and the rest in later blocks.
    """
    labelled = blocked.drop("block", "blocks").join(
        components.hint("merge"), "node", "left"
    )
    labelled = labelled.withColumn("component", coalesce("component", "node"))
    component_sizes = labelled.groupBy("cell", "component").agg(
        count("*").alias("nodes"), F.sum("n_shingles").alias("size")
    )
    largest = F.max(struct("nodes", "size", "component"))
    cells = component_sizes.groupBy("cell").agg(
        largest["component"].alias("largest"),
        config.blocks_for(
            F.sum("nodes") - largest["nodes"], F.sum("size") - largest["size"]
        ).alias("stray_blocks"),
        config.blocks_for(largest["nodes"], largest["size"]).alias("other_blocks"),
    )
    leading_blocks = col("stray_blocks")
    trailing_blocks = col("other_blocks")
    block = when(
        col("component") == col("largest"),
        leading_blocks + _node_bucket(trailing_blocks),
    ).otherwise(_node_bucket(leading_blocks))
    joined = skew_aware_join(
        labelled, cells.where(leading_blocks > 0).hint("merge"), "cell", "inner"
    )
    return joined.withColumns(
        {"block": block, "blocks": leading_blocks + trailing_blocks}
    )


def _node_bucket(n_blocks: Column) -> Column:
    return pmod(xxhash64("node"), n_blocks)


def _replicate_to_tiles(blocked: DataFrame, leading_blocks: Column) -> DataFrame:
    """Replicate each member to every tile that includes its block.

    The first `leading_blocks` blocks are paired with all blocks; the rest are paired only with the leading ones.
    """
    n_paired_blocks = when(col("block") < leading_blocks, col("blocks")).otherwise(
        leading_blocks
    )
    replicated = blocked.withColumn(
        "other", explode(sequence(lit(0), n_paired_blocks - 1))
    )
    block_pair = least("block", "other").alias("left_block"), greatest(
        "block", "other"
    ).alias("right_block")
    return replicated.select("cell", *block_pair, "block", "node", "counts", "earlier")


def _find_candidates(tiles: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Return the nodes in each tile's candidate pairs, each with an adjacency bitmap (`partners`) over those nodes."""

    def search_tile(tile: pa.RecordBatch) -> dict[str, np.ndarray | pa.Array]:
        vectors = [
            np.frombuffer(vector, f"u{len(vector) // config.groups}")
            for vector in tile["counts"].to_pylist()
        ]
        points = np.array(vectors)
        blocks = tile["block"].to_numpy()
        left_rows, right_rows = (
            np.flatnonzero(blocks == tile[side][0].as_py()) for side in _TILE_KEYS[1:]
        )
        is_diagonal = tile["left_block"][0] == tile["right_block"][0]
        left = right = left_rows[:0]
        if len(left_rows) and len(right_rows):
            left, right = candidate_pairs(
                points[left_rows],
                None if is_diagonal else points[right_rows],
                config.ratio,
            )
            left, right = left_rows[left], right_rows[right]
        is_first_shared_cell = (
            _intersection_sizes(Ragged.from_lists(tile["earlier"]), left, right) == 0
        )
        candidate_rows, endpoints = np.unique(
            [left[is_first_shared_cell], right[is_first_shared_cell]],
            return_inverse=True,
        )
        adjacency = np.zeros((len(candidate_rows), len(candidate_rows)), bool)
        adjacency[*endpoints.reshape(2, -1)] = True
        bitmaps = pa.array(
            [bits.tobytes() for bits in np.packbits(adjacency, axis=1)], pa.binary()
        )
        return {"node": tile["node"].take(candidate_rows), "partners": bitmaps}

    return _apply_per_tile(tiles, search_tile, "node long, partners binary")


def _fetch_shingle_sets(
    nodes: DataFrame, members: DataFrame, texts: DataFrame, config: JaccardJoinConfig
) -> DataFrame:
    """Return the given nodes with their number of `copies` and their `shingles`, recomputed from the texts."""
    selected_members = members.select("node", "document", "copies").join(
        nodes.distinct().hint("merge"), "node", "left_semi"
    )
    node_texts = texts.join(selected_members.hint("merge"), "document").dropDuplicates(
        ["document"]
    )
    shingles = map_texts(
        lambda chunk: config.shingles(chunk).to_bytes(), "binary", col("text")
    )
    return materialize_as_parquet(
        node_texts.select("node", "copies", shingles.alias("shingles")), "sets"
    )


def _verify(
    candidates: DataFrame, sets: DataFrame, config: JaccardJoinConfig
) -> DataFrame:
    """Check candidate pairs against the Jaccard threshold and return one row per tile and linked node.

    Within the tile, `links` counts the rows the node links to, and `hub` is the smallest node in its component.
    """

    def verify_tile(tile: pa.RecordBatch) -> dict[str, np.ndarray | pa.Array]:
        sets = Ragged.from_bytes(tile["shingles"], np.uint64)
        nodes = tile["node"].to_numpy()
        bitmaps = Ragged.from_bytes(tile["partners"]).values.reshape(len(nodes), -1)
        left, right = np.nonzero(np.unpackbits(bitmaps, axis=1))
        is_match = meets_jaccard_threshold(
            _intersection_sizes(sets, left, right),
            sets.sizes[left] + sets.sizes[right],
            config.ratio,
        )
        src = np.append(left[is_match], right[is_match])
        dst = np.append(right[is_match], left[is_match])
        n_links = np.bincount(src, tile["copies"].to_numpy()[dst], len(nodes)).astype(
            np.int64
        )
        roots = np.arange(len(nodes))
        while (roots[src] != roots[dst]).any():
            np.minimum.at(roots, src, roots[dst])
            roots = roots[roots]
        return {
            "node": nodes[n_links > 0],
            "hub": nodes[roots[n_links > 0]],
            "links": n_links[n_links > 0],
        }

    return _apply_per_tile(
        candidates.join(sets.hint("merge"), "node"),
        verify_tile,
        "node long, hub long, links long",
    )


def _apply_per_tile(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], dict[str, np.ndarray | pa.Array]],
    result_schema: str,
) -> DataFrame:
    """Apply `func` to each tile's rows, sorted by node, and materialize the results with their tile keys."""

    def process_tile(key: tuple, tile: pa.Table) -> pa.Table:
        result = func(tile.sort_by("node").combine_chunks().to_batches()[0])
        key_columns = {
            name: pa.repeat(value, len(result["node"]))
            for name, value in zip(_TILE_KEYS, key, strict=True)
        }
        return pa.table(key_columns | result)

    schema = f"cell long, left_block long, right_block long, {result_schema}"
    return materialize_as_parquet(
        rows.groupBy(*_TILE_KEYS).applyInArrow(process_tile, schema), "tiles"
    )


def _intersection_sizes(
    sets: Ragged, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each (left, right) pair of sets."""
    sizes = np.zeros(len(left), np.int64)
    if not len(left) or not len(sets.values):
        return sizes
    values, dense_ids = np.unique(sets.values, return_inverse=True)
    sets = sets.with_values(dense_ids)
    in_left_set = np.zeros(len(values), bool)
    order = np.argsort(left, kind="stable")
    for start, end in pairwise([*run_starts(left[order]), len(order)]):
        left_set = sets[left[order[start]]]
        right_sets = sets.take(right[order[start:end]])
        in_left_set[left_set] = True
        sizes[order[start:end]] = right_sets.with_values(
            in_left_set[right_sets.values]
        ).sums()
        in_left_set[left_set] = False
    return sizes
