"""Property-based tests of the array helpers against pure-Python reference implementations."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from curricle.llm.arrays import KeyIndex, Ragged, rolling_hashes
from curricle.llm.texts import word_hashes
from tests.llm.corpus import split_words

no_deadline = settings(deadline=None, database=None)
keys = st.integers(0, 2**64 - 1)
text_strategy = st.lists(
    st.sampled_from(["a", "A", "É", "é", "\x00", " ", "\v", "aaaaaaaa"])
).map("".join)


@no_deadline
@given(st.lists(keys, unique=True), st.lists(keys))
def test_key_index_finds_only_indexed_keys(indexed, probes):
    positions = KeyIndex(np.array(indexed, np.uint64)).find(
        np.array(indexed + probes, np.uint64)
    )
    assert positions.tolist() == [
        indexed.index(key) if key in indexed else -1 for key in indexed + probes
    ]


@no_deadline
@given(st.lists(st.lists(st.integers(0, 5))))
def test_ragged_counts_sums_and_pads_per_row(rows):
    ragged = Ragged.from_lists(pa.array([[9], *rows], pa.list_(pa.int64()))[1:])
    distinct, counts = ragged.counted()
    assert distinct.to_lists().to_pylist() == [sorted(set(row)) for row in rows]
    assert counts.tolist() == [
        count for row in rows for _, count in sorted(Counter(row).items())
    ]
    assert ragged.sums().tolist() == [sum(row) for row in rows]
    assert ragged.padded(7, before=2, after=1).to_lists().to_pylist() == [
        [7, 7, *row, 7] for row in rows
    ]


@no_deadline
@given(st.lists(st.integers(0, 1), max_size=60), st.integers(1, 13))
def test_rolling_hashes_match_iff_windows_are_equal(values, width):
    windows = [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    hashes = rolling_hashes(np.array(values, np.uint8), width).tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


@no_deadline
@given(st.lists(st.none() | text_strategy))
def test_word_hashes_match_iff_words_are_equal(texts):
    hashes = word_hashes(pa.array(texts, pa.string()))
    words = [split_words(text) for text in texts]
    assert hashes.sizes.tolist() == [len(row) for row in words]
    flat_words = [word for row in words for word in row]
    assert (
        len(set(zip(flat_words, hashes.values, strict=True)))
        == len(set(flat_words))
        == len(set(hashes.values))
    )
