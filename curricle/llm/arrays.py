"""NumPy utilities for vectorized batch processing inside a Spark task."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash values to 64 bits with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64)
    mixed += _GOLDEN
    for shift, multiplier in ((30, _MIX_1), (27, _MIX_2)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of values, computed in O(log(window_size)) passes."""
    hashes, current_size = values.astype(np.uint64), 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        hashes = hashes[:-step] * pow(_MIX_1, current_size, 2**64) + hashes[step:]
        current_size += step
    return mix64(hashes)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each (start, size) pair."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def count_by_key(
    keys: np.ndarray, weights: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and their counts, or their summed `weights` if given."""
    if weights is None:
        return np.unique(keys, return_counts=True)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = run_starts(keys)
    return keys[starts], np.add.reduceat(weights[order], starts)


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows stored in a flat array: row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_bytes(cls, column: pa.Array, dtype: type = np.uint8) -> "Ragged":
        """Interpret the bytes of a string or binary column as `dtype` values. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_lists(cls, column: pa.ListArray) -> "Ragged":
        return cls(
            column.flatten().to_numpy(),
            sizes_to_offsets(column.value_lengths().fill_null(0).to_numpy()),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def with_values(self, values: np.ndarray) -> "Ragged":
        return Ragged(values, self.offsets)

    def where(self, mask: np.ndarray) -> "Ragged":
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def take(self, rows: np.ndarray) -> "Ragged":
        sizes = self.offsets[rows + 1] - self.offsets[rows]
        return Ragged(
            self.values[concat_ranges(self.offsets[rows], sizes)],
            sizes_to_offsets(sizes),
        )

    def heads(self, sizes: np.ndarray) -> "Ragged":
        """Return the first `sizes[i]` values of each row `i`."""
        return Ragged(
            self.values[concat_ranges(self.offsets[:-1], sizes)],
            sizes_to_offsets(sizes),
        )

    def padded(self, fill_value: int, before: int = 0, after: int = 0) -> "Ragged":
        """Pad each row with `before` leading and `after` trailing copies of `fill_value`."""
        positions = np.concatenate(
            [np.repeat(self.offsets[:-1], before), np.repeat(self.offsets[1:], after)]
        )
        return Ragged(
            np.insert(self.values, positions, fill_value),
            sizes_to_offsets(self.sizes + before + after),
        )

    def counted(self) -> tuple["Ragged", np.ndarray]:
        """Return each row's sorted distinct values and their counts within that row."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        is_run_start = np.ones(len(values) + 1, bool)
        np.not_equal(values[1:], values[:-1], out=is_run_start[1:-1])
        is_run_start[self.offsets] = True
        starts = np.flatnonzero(is_run_start)
        return Ragged(
            values[starts[:-1]], np.searchsorted(starts, self.offsets)
        ), np.diff(starts)

    def distinct(self) -> "Ragged":
        return self.counted()[0]

    def sums(self) -> np.ndarray:
        is_nonempty = self.sizes > 0
        sums = np.zeros(len(self), np.result_type(self.values, np.int64))
        sums[is_nonempty] = np.add.reduceat(
            self.values, self.offsets[:-1][is_nonempty], dtype=sums.dtype
        )
        return sums

    def to_lists(self) -> pa.ListArray:
        """Convert to an Arrow list array. Spark has no unsigned types, so those are reinterpreted as signed."""
        values = (
            self.values.view(f"i{self.values.itemsize}")
            if self.values.dtype.kind == "u"
            else self.values
        )
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), values)

    def to_bytes(self) -> pa.BinaryArray:
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(pa.binary(), len(self), [None, offsets, data])


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_struct_list_array(
    rows: np.ndarray, num_rows: int, **fields: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build a column of `num_rows` struct lists. `rows` gives each struct's row index and must be ascending."""
    offsets = np.searchsorted(rows, np.arange(num_rows + 1))
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), to_struct_array(**fields)
    )


class KeyIndex:
    """A hash index over distinct 64-bit keys, with vectorized lookups in constant time per key."""

    def __init__(self, keys: np.ndarray):
        hashes = self._hash(keys)
        order = np.argsort(hashes)
        self._shift = 63 - len(keys).bit_length()
        self._hashed = np.append(hashes[order], np.uint64(2**64 - 1))
        self._places = np.append(order, -1).astype(np.int32)
        slot_sizes = np.bincount(
            (hashes >> self._shift).view(np.int64), minlength=2 ** (64 - self._shift)
        )
        self._slot_starts = sizes_to_offsets(slot_sizes).astype(np.int32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's position in the indexed keys, or -1 if it is not found."""
        hashes = self._hash(keys)
        positions = self._slot_starts[(hashes >> self._shift).view(np.int64)].astype(
            np.int64
        )
        active_probes = np.flatnonzero(self._hashed[positions] < hashes)
        while len(active_probes):
            positions[active_probes] += 1
            active_probes = active_probes[
                self._hashed[positions[active_probes]] < hashes[active_probes]
            ]
        return np.where(self._hashed[positions] == hashes, self._places[positions], -1)

    @staticmethod
    def _hash(keys: np.ndarray) -> np.ndarray:
        return keys.astype(np.uint64, copy=False) * _GOLDEN
