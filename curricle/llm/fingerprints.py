"""Merkle tree fingerprints of texts: compare roots to test equality, and subtrees to locate edits.

The levels below the root are sections, paragraphs and sentences, so edits can be located even within a single
paragraph. Every character belongs to exactly one node at each level.

- A sentence ends after '.', '!' or '?' followed by a space.
- A paragraph ends after a line break and any empty lines that follow.
- A section ends at an empty line, before a '#' heading, and after one in eight paragraphs, selected by hash. This
  content-defined chunking also splits long texts without headings, and keeps edits from shifting distant boundaries.
"""

from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from curricle.llm.arrays import (
    Ragged,
    sizes_to_offsets,
    concat_ranges,
    run_starts,
    mix64,
    to_struct_list_array,
    to_struct_array,
)
from curricle.llm.texts import map_texts

LEVELS = ("sections", "paragraphs", "sentences")
TREE_TYPE = "root string, " + ", ".join(
    f"{level} struct<hashes: array<long>, lengths: array<int>>" for level in LEVELS
)

_SPANS_TYPE = "array<struct<start: long, end: long>>"
_DIFFERENCE_TYPE = f"likeness double, removed {_SPANS_TYPE}, added {_SPANS_TYPE}"
_DIGEST_BYTES = 32
_PARAGRAPHS_PER_SECTION = 8


def fingerprint(docs: DataFrame) -> DataFrame:
    """Add the Merkle `tree` of each full text and its root hash as `fingerprint`. Does not shuffle.

    Identical texts have identical trees regardless of id. A null text is treated as empty, so its tree has only a root.
    """
    return docs.withColumn("tree", merkle_tree(col("text"))).withColumn(
        "fingerprint", col("tree.root")
    )


def merkle_tree(text: Column) -> Column:
    """Build a struct of the hex SHA-256 `root` and each level's node `hashes` (64-bit) and `lengths` (code points)."""
    return map_texts(_build_trees, TREE_TYPE, text.cast("string"))


def compare_trees(old: Column, new: Column) -> Column:
    """Diff two versions of a text using only their Merkle trees.

    likeness: the fraction of both texts' code points covered by matching nodes; 1 for two empty texts.
    removed, added: spans found only in the old or only in the new text, as end-exclusive code point offsets.
        Moved nodes do not count as edits, and duplicate nodes are matched one-to-one.
    """
    return arrow_udf(_compare_trees, _DIFFERENCE_TYPE)(old, new)


def compare_texts(old: Column, new: Column) -> Column:
    """Diff two texts without storing their trees, returning `old_root`, `new_root` and the `compare_trees` fields."""

    def build_and_compare(*versions: pa.Array) -> pa.Array:
        trees = [_build_trees(texts) for texts in versions]
        diff = _compare_trees(*trees)
        fields = dict(zip(diff.type.names, diff.flatten(), strict=True))
        return to_struct_array(
            old_root=trees[0].field("root"), new_root=trees[1].field("root"), **fields
        )

    return_type = f"old_root string, new_root string, {_DIFFERENCE_TYPE}"
    return map_texts(
        build_and_compare, return_type, old.cast("string"), new.cast("string")
    )


def _build_trees(texts: pa.Array) -> pa.StructArray:
    raw = Ragged.from_bytes(texts)
    data = raw.values
    text_ends = raw.offsets[1:][raw.sizes > 0]
    prev_byte = np.roll(data, 1)
    next_byte = np.roll(data, -1)
    prev_byte[raw.offsets[:-1][raw.sizes > 0]] = 0
    continuation_bytes = np.flatnonzero(data >> 6 == 2)

    def build_level(digests: bytes, ends: np.ndarray) -> pa.StructArray:
        offsets = np.searchsorted(ends, raw.offsets, "right")
        lengths = np.diff(
            ends - np.searchsorted(continuation_bytes, ends), prepend=0
        ).astype(np.int32)
        return to_struct_array(
            hashes=Ragged(_truncate_digests(digests), offsets).to_lists(),
            lengths=Ragged(lengths, offsets).to_lists(),
        )

    is_paragraph_end = (data == ord("\n")) & (next_byte != ord("\n"))
    is_paragraph_end[text_ends - 1] = True
    is_sentence_end = (data == ord(" ")) & (
        (prev_byte == ord(".")) | (prev_byte == ord("!")) | (prev_byte == ord("?"))
    )
    sentence_ends = np.flatnonzero(is_sentence_end | is_paragraph_end) + 1
    sentence_digests = _hash_spans(data.tobytes(), sentence_ends)

    paragraph_ends = np.flatnonzero(is_paragraph_end) + 1
    paragraph_digests = _hash_parent_nodes(
        sentence_digests, sentence_ends, paragraph_ends
    )

    is_explicit_boundary = (prev_byte[paragraph_ends - 1] == ord("\n")) | (
        next_byte[paragraph_ends - 1] == ord("#")
    )
    is_hash_boundary = (
        _truncate_digests(paragraph_digests) % _PARAGRAPHS_PER_SECTION == 0
    )
    section_ends = np.union1d(
        paragraph_ends[is_explicit_boundary | is_hash_boundary], text_ends
    )
    section_digests = _hash_parent_nodes(
        paragraph_digests, paragraph_ends, section_ends
    )

    root_digests = _hash_parent_nodes(section_digests, section_ends, raw.offsets[1:])
    return to_struct_array(
        root=pa.array(root_digests.hex(" ", _DIGEST_BYTES).split(), pa.string()),
        sections=build_level(section_digests, section_ends),
        paragraphs=build_level(paragraph_digests, paragraph_ends),
        sentences=build_level(sentence_digests, sentence_ends),
    )


def _hash_spans(data: bytes, ends: np.ndarray) -> bytes:
    return b"".join(
        [
            sha256(data[start:end]).digest()
            for start, end in pairwise([0, *ends.tolist()])
        ]
    )


def _hash_parent_nodes(
    child_digests: bytes, child_ends: np.ndarray, parent_ends: np.ndarray
) -> bytes:
    return _hash_spans(
        child_digests, _DIGEST_BYTES * np.searchsorted(child_ends, parent_ends, "right")
    )


def _truncate_digests(digests: bytes) -> np.ndarray:
    return np.frombuffer(digests, "<i8")[:: _DIGEST_BYTES // 8].copy()


def _compare_trees(old: pa.Array, new: pa.Array) -> pa.Array:
    sides = _UnmatchedNodes(old), _UnmatchedNodes(new)
    for level in LEVELS:
        old_keys, new_keys = (side.descend(level) for side in sides)
        _, old_matches, new_matches = np.intersect1d(
            old_keys, new_keys, assume_unique=True, return_indices=True
        )
        sides[0].close(old_matches)
        sides[1].close(new_matches)
    total_lengths = sum(side.text_lengths for side in sides)
    edited_lengths = sum(side.open_lengths() for side in sides)
    return to_struct_array(
        likeness=1 - edited_lengths / np.maximum(total_lengths, 1),
        removed=sides[0].spans(),
        added=sides[1].spans(),
    )


class _UnmatchedNodes:
    """Tracks the unmatched nodes in a batch of trees. Positions are offsets into the concatenated texts."""

    def __init__(self, trees: pa.StructArray):
        self._levels = dict(zip(LEVELS, trees.flatten()[1:], strict=True))
        self.text_lengths = self._nodes(LEVELS[0])[1].sums()
        self._text_starts = sizes_to_offsets(self.text_lengths)
        self._rows = np.arange(len(trees))
        self._starts, self._ends = self._text_starts[:-1], self._text_starts[1:]

    def descend(self, level: str) -> np.ndarray:
        """Replace unmatched nodes with their children and return match keys built from row, hash and occurrence."""
        hashes, lengths = self._nodes(level)
        bounds = sizes_to_offsets(lengths.values)
        first_child = np.searchsorted(bounds, self._starts)
        nodes = concat_ranges(
            first_child, np.searchsorted(bounds, self._ends) - first_child
        )
        self._rows, self._starts, self._ends = (
            hashes.rows[nodes],
            bounds[nodes],
            bounds[nodes + 1],
        )
        keys = mix64(self._rows) ^ hashes.values[nodes].view(np.uint64)
        order = np.argsort(keys, kind="stable")
        keys[order] += concat_ranges(
            0, np.diff(run_starts(keys[order]), append=len(keys))
        ).astype(np.uint64)
        return keys

    def close(self, nodes: np.ndarray) -> None:
        self._rows, self._starts, self._ends = (
            np.delete(x, nodes) for x in (self._rows, self._starts, self._ends)
        )

    def open_lengths(self) -> np.ndarray:
        return np.bincount(
            self._rows, self._ends - self._starts, len(self.text_lengths)
        )

    def spans(self) -> pa.ListArray:
        """Return the unmatched spans of each text, merging adjacent nodes."""
        is_boundary = np.ones(len(self._rows) + 1, bool)
        is_boundary[1:-1] = (self._starts[1:] != self._ends[:-1]) | (
            self._rows[1:] != self._rows[:-1]
        )
        rows = self._rows[is_boundary[:-1]]
        start = self._starts[is_boundary[:-1]] - self._text_starts[rows]
        end = self._ends[is_boundary[1:]] - self._text_starts[rows]
        return to_struct_list_array(rows, len(self.text_lengths), start=start, end=end)

    def _nodes(self, level: str) -> list[Ragged]:
        return [Ragged.from_lists(field) for field in self._levels[level].flatten()]
