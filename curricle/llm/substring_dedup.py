"""Deduplicate long byte substrings across a corpus using longest previous factor (LPF) arrays.

A *window* is the `min_length` bytes starting at a position. It duplicates an earlier window if and only if the LPF
at that position is at least `min_length`. A single suffix array would be many times larger than the corpus, so
suffixes are partitioned into small buckets, with identical windows in the same bucket:

1. A window's *anchor* is its minimizer, the short substring with the lowest hash. Identical windows have the same
   anchor at the same offset. Consecutive windows that share an anchor form a *segment*, whose partition key
   (`route`) is the anchor's hash.
2. Segments with a unique anchor cannot contain duplicates, so their bytes are not shuffled to the buckets.
3. Identical segments are reduced to their first occurrence and a count before the shuffle.
4. Segments of any remaining hot keys are split and re-keyed by longer substrings of their windows.
5. Each bucket builds its own suffix array and finds the previous factors.

Hashes are only used for partitioning. Every match is verified against the actual bytes.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)

from curricle.llm.arrays import (
    Ragged,
    concat_ranges,
    run_starts,
    to_struct_list_array,
    to_struct_array,
    rolling_hashes,
)
from curricle.llm.suffix_arrays import previous_factors, suffix_array
from curricle.llm.texts import (
    CHUNK_BYTES,
    join_document_results,
    keyed_texts,
    map_texts,
    text_chunks,
    text_or_empty,
)
from curricle.operators.joins import skew_aware_join
from curricle.session import materialize_as_parquet

# Maximum windows per run in each pass of hot-key splitting. The last pass splits into single windows.
_RUN_LENGTHS = (16, 1)
_SUFFIXES_PER_ARRAY = 1 << 14


def remove_repeated_substrings(
    docs: DataFrame,
    min_length: int = 200,
    keep_first: bool = True,
    bucket_segments: int = 4096,
) -> DataFrame:
    """Return `docs` with `kept` (the remaining UTF-8 bytes) and `removed` (maximal byte spans, end exclusive).

    A byte is removed if it is part of a `min_length`-byte window that also occurs earlier, ordered by id and then
    position. If `keep_first` is false, the first occurrence is removed too. Matches may overlap and may occur within
    one document, but never cross document boundaries. A span may split a multi-byte character. `bucket_segments`
    controls task size and does not affect the result.

    Null text is treated as empty, and null ids sort first. Duplicate rows count as copies at the same position: with
    `keep_first` they all count as the first occurrence; otherwise the text is removed from all of them.
    """
    texts = keyed_texts(docs).withColumn("text", col("text").cast("binary"))
    candidates = materialize_as_parquet(
        _find_candidate_segments(texts, min_length), "suspects"
    )
    segments = _split_hot_keys(
        _fetch_segments(texts, candidates, min_length), min_length, bucket_segments
    )
    retained = materialize_as_parquet(
        _find_retained_windows(segments, min_length, keep_first, bucket_segments),
        "cleared",
    )

    # Retained runs are nested in candidate runs, so pairing up the sorted boundaries gives the duplicate windows.
    runs = (
        candidates.select("document", inline("segments"))
        .select(*retained.columns)
        .unionByName(retained)
    )
    boundaries = sort_array(
        flatten(collect_list(array("start", col("start") + col("windows"))))
    )
    annotated = join_document_results(
        docs, runs.groupBy("document").agg(boundaries.alias("removed"))
    )
    return_type = "kept binary, removed array<struct<start: long, end: long>>"
    result = map_texts(
        partial(_remove_spans, min_length), return_type, text_or_empty(), col("removed")
    )
    return annotated.withColumns({"kept": result["kept"], "removed": result["removed"]})


def _find_candidate_segments(texts: DataFrame, min_length: int) -> DataFrame:
    """Return each document's `segments` with a non-unique anchor. `lead` is the anchor's offset in the segment."""
    schema = f"document {dict(texts.dtypes)['document']}, start int, windows int, lead int, route long"
    segments = materialize_as_parquet(
        texts.mapInArrow(partial(_find_segments, min_length), schema), "anchors"
    )
    duplicate_keys = (
        segments.groupBy("route").count().where(col("count") > 1).select("route")
    )
    segment_set = collect_set(struct("start", "windows", "lead", "route")).alias(
        "segments"
    )
    return (
        skew_aware_join(segments, duplicate_keys.hint("merge"), "route", "left_semi")
        .groupBy("document")
        .agg(segment_set)
    )


def _find_segments(
    min_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    anchor_length = max(1, min_length // 4)
    for chunk in text_chunks(batches):
        texts = Ragged.from_bytes(chunk["text"])
        # Only the last text in a chunk can be oversized. Align the strides to the start of that text so that its
        # segments do not depend on the other texts in the chunk.
        strides = [
            0,
            *range(texts.offsets[-2] + CHUNK_BYTES, len(texts.values), CHUNK_BYTES),
            len(texts.values),
        ]
        for stride_start, stride_end in pairwise(strides):
            hashes = rolling_hashes(
                texts.values[stride_start : stride_end + min_length - 1], anchor_length
            )
            anchors = _sliding_argmin(hashes, min_length - anchor_length + 1)
            text_starts = texts.offsets - stride_start
            starts = np.union1d(
                run_starts(anchors),
                text_starts[(text_starts >= 0) & (text_starts < len(anchors))],
            )
            rows = np.searchsorted(text_starts, starts, "right") - 1
            windows = np.minimum(
                np.diff(starts, append=len(anchors)),
                text_starts[rows + 1] - min_length + 1 - starts,
            )
            starts = starts[windows > 0]
            rows = rows[windows > 0]
            windows = windows[windows > 0]
            int_columns = np.array(
                [starts - text_starts[rows], windows, anchors[starts] - starts],
                np.int32,
            )
            columns = [
                chunk["document"].take(rows),
                *int_columns,
                hashes[anchors[starts]].view(np.int64),
            ]
            yield pa.record_batch(
                columns, ["document", "start", "windows", "lead", "route"]
            )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of every `width` consecutive hashes, comparing the upper 32 bits. Ties go to the leftmost."""
    minima = hashes & 0xFFFFFFFF00000000 | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return (minima & 0xFFFFFFFF).view(np.int64)


def _fetch_segments(
    texts: DataFrame, candidates: DataFrame, min_length: int
) -> DataFrame:
    def with_bytes(segment: Column) -> Column:
        return segment.withField(
            "bytes",
            substring("text", segment.start + 1, segment.windows + min_length - 1),
        )

    joined = texts.join(candidates.hint("merge"), "document")
    return joined.select(
        "document", inline(transform("segments", with_bytes)), lit(1).alias("copies")
    )


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    first_occurrence = F.min(struct("document", "start")).alias("first")
    deduplicated = segments.groupBy("route", "lead", "bytes").agg(
        first_occurrence, F.sum("copies").alias("copies")
    )
    return materialize_as_parquet(
        deduplicated.select("route", "lead", "bytes", "first.*", "copies"), "segments"
    )


def _split_hot_keys(
    segments: DataFrame, min_length: int, max_per_key: int
) -> DataFrame:
    """Return distinct segments, split until no key exceeds `max_per_key`. Single windows are keyed by all their bytes."""
    segments = _deduplicate_segments(segments)
    unskewed_dfs = []
    for run_length in _RUN_LENGTHS:
        hot_keys = materialize_as_parquet(
            segments.groupBy("route")
            .count()
            .where(col("count") > max_per_key)
            .select("route"),
            "crowded",
        )
        if hot_keys.isEmpty():
            break
        unskewed_dfs.append(skew_aware_join(segments, hot_keys, "route", "left_anti"))
        segments = _deduplicate_segments(
            _split_into_runs(
                skew_aware_join(segments, hot_keys, "route", "left_semi"),
                min_length,
                run_length,
            )
        )
    return reduce(DataFrame.unionByName, unskewed_dfs, segments)


def _split_into_runs(
    segments: DataFrame, min_length: int, run_length: int
) -> DataFrame:
    """Split at multiples of `run_length` before the anchor, and key each run by the bytes its windows all share."""
    lead = col("lead")
    run_length = min(run_length, min_length)
    last_lead = lead - (octet_length("bytes") - min_length)
    bases = sequence(last_lead - last_lead % run_length, lead, lit(run_length))
    runs = segments.withColumn("base", explode(bases))
    base = col("base")
    max_lead = least(lead, base + run_length - 1)
    min_lead = greatest(last_lead, base)
    return runs.select(
        xxhash64(
            base, substring("bytes", lead - base + 1, min_length - run_length + 1)
        ).alias("route"),
        max_lead.alias("lead"),
        substring("bytes", lead - max_lead + 1, max_lead - min_lead + min_length).alias(
            "bytes"
        ),
        "document",
        (col("start") + lead - max_lead).alias("start"),
        "copies",
    )


def _find_retained_windows(
    segments: DataFrame, min_length: int, keep_first: bool, bucket_segments: int
) -> DataFrame:
    """Return the runs of candidate windows to retain, as `document`, `start` and number of `windows`."""

    def process_bucket(bucket: pa.Table) -> pa.Table:
        sort_keys = [(name, "ascending") for name in ("doc_id", "text_hash", "start")]
        bucket = (
            bucket.sort_by(sort_keys, null_placement="at_start")
            .combine_chunks()
            .to_batches()[0]
        )
        text = Ragged.from_bytes(bucket["bytes"])
        can_retain = keep_first | (bucket["copies"].to_numpy() == 1)
        keep_mask = np.zeros(len(text.values), bool)
        keep_mask[
            concat_ranges(text.offsets[:-1], (text.sizes - min_length + 1) * can_retain)
        ] = True
        for starts, ends in _batch_candidate_suffixes(
            text, bucket["route"].to_numpy(), bucket["lead"].to_numpy(), min_length
        ):
            matches = previous_factors(
                *suffix_array(text.values, starts, ends), min_length
            )
            keep_mask[matches.starts] = False
            keep_mask[matches.sources] &= keep_first
        rows, starts, ends = _find_true_runs(text.with_values(keep_mask))
        run_columns = {
            "start": bucket["start"].to_numpy()[rows] + starts,
            "windows": ends - starts,
        }
        run_columns = {
            name: values.astype(np.int32) for name, values in run_columns.items()
        }
        return pa.table({"document": bucket["document"].take(rows), **run_columns})

    num_buckets = max(1, -(-segments.count() // bucket_segments))
    bucketed = segments.select(
        "*", "document.*", pmod(xxhash64("route"), lit(num_buckets)).alias("bucket")
    )
    schema = f"document {dict(segments.dtypes)['document']}, start int, windows int"
    return bucketed.groupBy("bucket").applyInArrow(process_bucket, schema)


def _batch_candidate_suffixes(
    text: Ragged, keys: np.ndarray, leads: np.ndarray, min_length: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of suffix starts and ends for segments that share a key. Matches never cross batches."""
    _, key_ids, key_counts = np.unique(keys, return_inverse=True, return_counts=True)
    windows = (text.sizes - min_length + 1) * (key_counts[key_ids] > 1)
    rows = np.repeat(np.arange(len(text)), windows)
    offsets = concat_ranges(0, windows)
    num_batches = -(-len(rows) // _SUFFIXES_PER_ARRAY)
    batch_ids = (key_ids[rows] + leads[rows] - offsets) % max(num_batches, 1)
    order = np.argsort(batch_ids.astype(np.uint16), kind="stable")
    for indices in (
        np.split(order, run_starts(batch_ids[order])[1:]) if num_batches else ()
    ):
        yield text.offsets[rows[indices]] + offsets[indices], text.offsets[
            rows[indices] + 1
        ]


def _find_true_runs(flags: Ragged) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, start and end of every maximal run of true flags."""
    padded = flags.padded(False, after=1)
    edges = np.flatnonzero(np.diff(padded.values, prepend=False))
    rows = np.searchsorted(padded.offsets, edges[::2], "right") - 1
    return rows, edges[::2] - padded.offsets[rows], edges[1::2] - padded.offsets[rows]


def _remove_spans(
    min_length: int, texts: pa.Array, run_boundaries: pa.Array
) -> pa.Array:
    data = Ragged.from_bytes(texts)
    boundaries = Ragged.from_lists(run_boundaries)
    starts, ends = (boundaries.values + data.offsets[boundaries.rows]).reshape(-1, 2).T
    starts, ends = starts[ends > starts], ends[ends > starts] + min_length - 1
    starts[1:] = np.maximum(starts[1:], ends[:-1])
    remove_mask = np.zeros(len(data.values), bool)
    remove_mask[concat_ranges(starts, ends - starts)] = True
    rows, span_starts, span_ends = _find_true_runs(data.with_values(remove_mask))
    cumulative_removed = np.append(
        0, np.cumsum(np.bincount(rows, span_ends - span_starts, len(data)))
    ).astype(np.int64)
    retained = Ragged(data.values[~remove_mask], data.offsets - cumulative_removed)
    return to_struct_array(
        kept=retained.to_bytes(),
        removed=to_struct_list_array(rows, len(data), start=span_starts, end=span_ends),
    )
