import math
from collections import Counter
from fractions import Fraction
from functools import cache

import pytest
from pyspark.sql.functions import col, lit

from curricle.llm.lm_scoring import context_tree_scores, score_texts, unigram_scores
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, split_words


def bits_with_context(text, depth):
    """Yield (bit prefix within the byte, preceding bytes, bit) for each bit of the text and its end marker."""
    data = b"\xff" * depth + (text or "").encode() + b"\xff"
    for offset in range(depth, len(data)):
        bits = f"{data[offset]:08b}"
        yield from (
            (bits[:length], data[offset - depth : offset][::-1], int(bits[length]))
            for length in range(8)
        )


@cache
def kt_probability(zeros, ones):
    numerator = math.prod(
        Fraction(2 * i + 1, 2) for count in (zeros, ones) for i in range(count)
    )
    return Fraction(numerator, math.factorial(zeros + ones))


def weighted_probability(events, depth):
    """Compute the context-tree weighting probability of (context, bit) pairs as an exact fraction."""
    node_prob = kt_probability(
        *(sum(bit == value for _, bit in events) for value in (0, 1))
    )
    if depth == 0:
        return node_prob
    branches = {context[0] for context, _ in events}
    children = (
        [(context[1:], bit) for context, bit in events if context[0] == byte]
        for byte in branches
    )
    return (
        node_prob
        + math.prod(weighted_probability(child, depth - 1) for child in children)
    ) / 2


def test_context_tree_scores_match_reference_implementation(spark):
    training_texts = ["abab abba", "bé ab", "bé ab", None]
    depth = 2
    rows = [
        (0, training_texts[0]),
        (1, training_texts[1]),
        (1, training_texts[2]),
        (2, None),
    ]
    rows += [(-1, "ab ab"), (-2, "zé😀"), (-3, ""), (None, "ba")]
    training_events = [
        event for text in training_texts for event in bits_with_context(text, depth)
    ]

    def conditional_probability(bit_prefix, context, bit):
        events = [event[1:] for event in training_events if event[0] == bit_prefix]
        return weighted_probability(
            [*events, (context, bit)], depth
        ) / weighted_probability(events, depth)

    expected = {
        doc_id: sum(
            math.log10(conditional_probability(*event))
            for event in bits_with_context(text, depth)
        )
        for doc_id, text in rows
    }
    scored_rows = context_tree_scores(
        documents(spark, rows), col("doc_id") >= 0, depth, max_broadcast_rows=9
    ).collect()
    assert {row.document.doc_id: row.score for row in scored_rows} == pytest.approx(
        expected, rel=1e-7
    )


def test_word_counts_are_exact_when_vocabulary_exceeds_broadcast_limit(spark):
    rows = [
        *((doc_id, generate_text(doc_id, 50).title()) for doc_id in range(40)),
        *make_edge_case_rows(),
    ]
    counts = Counter(
        word
        for doc_id, text in rows
        if doc_id and doc_id % 3
        for word in [*split_words(text), None]
    )
    expected = []
    for doc_id, text in set(rows):
        token_counts = [counts[word] for word in [*split_words(text), None]]
        score = sum(
            math.log10((count + 0.1) / (counts.total() + 0.1 * (len(counts) + 1)))
            for count in token_counts
        )
        expected.append(
            (
                str(doc_id),
                len(token_counts),
                sum(map(bool, token_counts)),
                counts.total(),
                round(score, 4),
            )
        )
    scored_rows = unigram_scores(
        documents(spark, rows), col("doc_id") % 3 != 0, max_broadcast_rows=100
    ).collect()
    assert sorted(
        (str(row.document.doc_id), *row[1:4], round(row.base_score, 4))
        for row in scored_rows
    ) == sorted(expected)


def test_unseen_prose_has_fewer_bits_per_byte_than_noise(spark):
    rows = [
        (-1, generate_text(1, 200)),
        (-2, generate_text(1, 200)[::-1]),
        *make_edge_case_rows(),
    ]
    scored_rows = (
        score_texts(documents(spark, rows), col("doc_id") > 0)
        .select("doc_id", "bits_per_byte", "key")
        .collect()
    )
    assert Counter((row.doc_id, row.key) for row in scored_rows) == Counter(
        (doc_id, "theirs") for doc_id, _ in rows
    )
    bits_per_byte = {row.doc_id: row.bits_per_byte for row in scored_rows}
    assert 0 < bits_per_byte[-1] < 2 and bits_per_byte[-2] > 8


def test_handles_empty_training_set_and_empty_input(spark):
    assert context_tree_scores(
        documents(spark, [(1, "é!")]), lit(False), 1
    ).first().bits_per_byte == pytest.approx(8)
    assert score_texts(documents(spark, []), lit(True), depth=0).collect() == []
