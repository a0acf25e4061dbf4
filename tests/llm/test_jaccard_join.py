import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from curricle.llm.jaccard_join import (
    JaccardJoinConfig,
    drop_near_duplicates,
    link_documents,
)
from curricle.llm.rtree import candidate_pairs
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, split_words
from tests.support import to_multiset


def make_corpus():
    rng = random.Random(1)
    base_words = generate_text(1, 150).split()
    chain_words = generate_text(2, 400).split()
    near_duplicates = [
        " ".join("edit" if rng.random() < 0.012 else word for word in base_words)
        for _ in range(70)
    ]
    chain = [" ".join(chain_words[start : start + 100]) for start in range(0, 100, 5)]
    tokens = [f"w{i}" for i in range(23)]
    at_threshold = [" ".join(tokens[:size]) for size in (23, 20, 17)]
    boilerplate = [
        f"{generate_text(3, 40)} {generate_text(10 + seed, 3 + seed)}"
        for seed in range(30)
    ]
    texts = [
        *near_duplicates,
        *chain,
        *at_threshold,
        *boilerplate,
        "Two Words",
        "two\twords\n",
        "two words two",
        "É",
        "é",
    ]
    texts += [generate_text(4, 30)] * 40
    rng.shuffle(texts)
    return [*enumerate(texts), (None, texts[0]), *make_edge_case_rows()]


def brute_force_clusters(rows, shingle_size, threshold):
    tokenized = [split_words(text) for _, text in rows]
    shingles = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in tokenized
    ]
    clusters = [{row} for row in range(len(rows))]
    link_counts = [0] * len(rows)
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingles[i] & shingles[j])
        if (
            overlap
            and Fraction(overlap, len(shingles[i]) + len(shingles[j]) - overlap)
            >= threshold
        ):
            link_counts[i], link_counts[j], merged = (
                link_counts[i] + 1,
                link_counts[j] + 1,
                clusters[i] | clusters[j],
            )
            for row in merged:
                clusters[row] = merged
    for row, (doc_id, _) in enumerate(rows):
        yield doc_id, len(shingles[row]), min(
            {rows[member][0] for member in clusters[row]} - {None}, default=None
        ), link_counts[row]


@pytest.mark.parametrize("counts", [(1, None), (150, None), (3, 200), (70, 70)])
def test_rtree_returns_exactly_the_pairs_whose_upper_bound_meets_threshold(counts):
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 30, (6, 16))
    left, right = (
        count and centres[rng.integers(0, 6, count)] + rng.integers(0, 9, (count, 16))
        for count in counts
    )
    other = left if right is None else right
    max_overlap = np.minimum(left[:, None], other).sum(axis=2)
    is_candidate = 100 * max_overlap >= 85 * (
        left.sum(axis=1)[:, None] + other.sum(axis=1) - max_overlap
    )
    actual = zip(*candidate_pairs(left, right, Fraction(85, 100)))
    expected = np.argwhere(
        np.triu(is_candidate, 1) if right is None else is_candidate
    ).tolist()
    assert (
        sorted(sorted(pair) if right is None else list(pair) for pair in actual)
        == expected
    )


def test_clusters_and_link_counts_match_brute_force_with_tiled_cells(spark):
    config = JaccardJoinConfig(
        shingle_words=4, threshold=0.85, groups=16, frequent_shingles=50, block_nodes=8
    )
    linked_df = link_documents(
        documents(spark, make_corpus()), config, count_links=True
    )
    expected = [
        (*row, "theirs")
        for row in brute_force_clusters(make_corpus(), 4, Fraction(85, 100))
    ]
    assert to_multiset(
        linked_df, "doc_id", "n_shingles", "component_id", "n_links", "node"
    ) == to_multiset(expected)


def test_keeps_one_row_per_cluster_when_only_outliers_are_compared_with_all_blocks(
    spark,
):
    docs = documents(spark, make_corpus())
    clusters = brute_force_clusters(make_corpus(), 5, Fraction(4, 5))
    expected = {
        row
        for row, (doc_id, _, component_id, _) in zip(make_corpus(), clusters)
        if doc_id == component_id
    }
    deduplicated_df = drop_near_duplicates(docs, JaccardJoinConfig(block_nodes=4))
    assert deduplicated_df.columns == docs.columns
    assert to_multiset(deduplicated_df, "doc_id", "text") == to_multiset(expected)


def test_shuffle_volume_is_linear_in_near_duplicate_cluster_size(spark, shuffled_rows):
    docs = documents(
        spark, [(doc_id, f"{generate_text(1, 60)} {doc_id}") for doc_id in range(4000)]
    )
    results = []
    shuffle_records = shuffled_rows(
        lambda: results.append(
            to_multiset(
                link_documents(docs, JaccardJoinConfig(block_nodes=16)), "component_id"
            )
        )
    )
    assert results == [{(0,): 4000}] and shuffle_records < 100 * 4000


def test_handles_empty_input(spark):
    assert link_documents(documents(spark, [])).collect() == []
