import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curricle.llm.substring_dedup import remove_repeated_substrings
from curricle.llm.suffix_arrays import previous_factors, suffix_array
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import to_multiset


def make_corpus(length):
    rng = random.Random(1)
    passage = generate_text(1, length // 4)
    rows = make_edge_case_rows()
    unique_text = "".join(rng.choices("abcdefgh", k=6 * length))
    texts = [
        f"{generate_text(10 + seed, seed % 30)}{passage}{generate_text(70 + seed, 25)}"
        for seed in range(45)
    ]
    texts += [generate_text(2, 70)] * 3 + [
        "ab" * length,
        "é" * (length // 2 + 1),
        "z" * length,
        "\x00" * (length + 3),
    ]
    at_threshold = unique_text[:length]
    below_threshold = unique_text[1 - length :]
    text_to_split = unique_text[2 * length : 4 * length - 2]
    texts += [
        f"<{at_threshold}>",
        f"({at_threshold})",
        f"<{below_threshold}>",
        f"({below_threshold})",
    ]
    texts += [text_to_split, text_to_split[: length - 1], text_to_split[length - 1 :]]
    texts += [rows[3][1].encode()[2**19 - 300 : 2**19 + 300].decode(errors="ignore")]
    return [*enumerate(texts), (None, passage), *rows]


def reference_substring_dedup(rows, length, keep_first):
    def iter_windows(doc_id, data):
        return (
            (data[offset : offset + length], (doc_id is not None, doc_id, offset))
            for offset in range(len(data) - length + 1)
        )

    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter()
    first_positions = {}
    for row in encoded_rows:
        for window, position in iter_windows(*row):
            counts[window] += 1
            first_positions[window] = min(
                first_positions.get(window, position), position
            )
    for doc_id, data in encoded_rows:
        removal_mask = bytearray(len(data))
        for window, position in iter_windows(doc_id, data):
            if (
                first_positions[window] != position
                if keep_first
                else counts[window] > 1
            ):
                removal_mask[position[2] : position[2] + length] = b"\x01" * length
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield doc_id, retained_bytes, tuple(
            match.span() for match in re.finditer(b"\x01+", removal_mask)
        ), "theirs"


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2), min_size=1, max_size=40).map(bytes))
def test_longest_previous_factors_match_brute_force(data):
    starts = np.arange(len(data))
    suffixes, lcp = suffix_array(
        np.frombuffer(data, np.uint8), starts, np.full(len(data), len(data))
    )
    assert suffixes.tolist() == sorted(starts, key=lambda start: data[start:])
    matches = previous_factors(suffixes, lcp, 1)
    max_lengths = np.zeros(len(data), int)
    np.maximum.at(max_lengths, matches.starts, matches.lengths)
    prefix_lengths = [
        [
            len(os.path.commonprefix([data[start:], data[prev_start:]]))
            for prev_start in range(start)
        ]
        for start in starts
    ]
    assert max_lengths.tolist() == [
        max(lengths, default=0) for lengths in prefix_lengths
    ]


@pytest.mark.parametrize(
    ("length", "keep_first", "bucket_segments"),
    [(200, False, 4096), (200, True, 6), (40, False, 6)],
)
def test_matches_reference_implementation(spark, length, keep_first, bucket_segments):
    deduplicated_rows = remove_repeated_substrings(
        documents(spark, make_corpus(length)), length, keep_first, bucket_segments
    ).collect()
    actual = [
        (row.doc_id, row.kept, tuple(map(tuple, row.removed)), row.start)
        for row in deduplicated_rows
    ]
    assert to_multiset(actual) == to_multiset(
        reference_substring_dedup(make_corpus(length), length, keep_first)
    )


def test_handles_empty_input(spark):
    assert remove_repeated_substrings(documents(spark, [])).collect() == []
