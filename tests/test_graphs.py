"""Tests for connected components, dependency stages and set similarity against brute-force results."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, count, pairwise

import pytest

from curricle.operators.graphs import connected_components, earliest_stages
from curricle.operators.similarity import find_similar_sets
from curricle.queries.disciplines import editor_teams, prerequisite_stages
from tests.support import to_multiset, make_df, run_statement


def merge_overlapping(groups) -> list[set]:
    merged: list[set] = []
    for group in map(set, groups):
        merged = [other for other in merged if not other & group] + [
            group.union(*(o for o in merged if o & group))
        ]
    return merged


def reference_stages(nodes: list[tuple]) -> list[tuple]:
    stages, available_items = {}, set()
    for stage in count():
        ready_nodes = [
            node
            for node in nodes
            if node[0] not in stages and available_items.issuperset(node[1])
        ]
        if not ready_nodes:
            return [
                (node_id, len(prerequisites), stages.get(node_id))
                for node_id, prerequisites, _ in nodes
            ]
        stages |= {node[0]: stage for node in ready_nodes}
        available_items.update(*(node[2] for node in ready_nodes))


def assert_stages(spark, nodes: list[tuple]) -> None:
    stages_df = earliest_stages(
        make_df(spark, "id bigint, needs array<bigint>, gives array<bigint>", nodes)
    )
    assert to_multiset(stages_df) == to_multiset(reference_stages(nodes))


def test_connected_components(spark):
    rng = random.Random(3)
    path_edges = list(pairwise(rng.sample(range(1000, 1300), 300)))
    star_edges = [(5_000_000_000, leaf) for leaf in range(2000, 2100)]
    edges = [
        *path_edges,
        *star_edges,
        *((rng.randrange(-50, 150), rng.randrange(-50, 150)) for _ in range(120)),
        (900, 900),
    ] * 2
    expected = [
        (node, min(component))
        for component in merge_overlapping(edges)
        for node in component - {min(component)}
    ]
    assert to_multiset(
        connected_components(make_df(spark, "a bigint, b bigint", edges))
    ) == to_multiset(expected)


def test_stages_with_cycles_and_shortcuts(spark):
    chain = [(1, [], [10]), (2, [10], [20]), (3, [20], [30]), (4, [10, 30], [])]
    shortcut = [(5, [30], [50]), (6, [10], [50]), (7, [50], [])]
    unreachable = [
        (8, [80], [80]),
        (9, [91], [92]),
        (10, [92], [91]),
        (11, [10, 99], [20]),
    ]
    assert_stages(spark, [*chain, *shortcut, *unreachable])


def test_stages_of_a_long_chain(spark):
    assert_stages(
        spark, [(0, [], [0]), *((step, [step - 1], [step]) for step in range(1, 40))]
    )


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_stages_of_a_random_graph(spark, seed):
    rng = random.Random(seed)

    def sample_nearby_ids(centre: int, sizes: list[int]) -> list[int]:
        return rng.sample(range(centre - 3, centre + 3), rng.choice(sizes))

    nodes = [
        (
            n,
            sample_nearby_ids(n // 3 - 2, [0, *[1] * 20, *[2] * 6]),
            sample_nearby_ids(n // 3, [0, 1, 1, 2]),
        )
        for n in range(300)
    ]
    assert_stages(spark, nodes)


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 3), Fraction(1)])
def test_similar_sets_finds_every_pair(spark, threshold):
    rng = random.Random(4)
    base_sets = [rng.sample(range(1, 60), size) for size in (1, 3, 4, 7, 9, 14, 19)]
    sets = [
        {
            0,
            *rng.choice(base_sets)[rng.randrange(2) :],
            *rng.sample(range(99), rng.randrange(3)),
        }
        for _ in range(150)
    ]
    sets += [set(), set(), *[{0, 200}] * 300]
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
        if x & y and Fraction(len(x & y), len(x | y)) >= threshold
    ]
    permuted_sets = [rng.sample(sorted(items), len(items)) for items in sets]
    sets_df = make_df(spark, "id bigint, items array<bigint>", enumerate(permuted_sets))
    assert to_multiset(find_similar_sets(sets_df, threshold)) == to_multiset(expected)


def test_editor_teams(spark, folder):
    editors_by_discipline = {}
    for wp_id, editor in run_statement(folder, "bridge_discipline_editors"):
        editors_by_discipline.setdefault(wp_id, []).append(editor)
    expected = [
        (
            editor,
            min(team),
            len(team),
            sum(editors[0] in team for editors in editors_by_discipline.values()),
        )
        for team in merge_overlapping(editors_by_discipline.values())
        for editor in team
    ]
    assert to_multiset(editor_teams(spark, folder)) == to_multiset(expected)


def test_prerequisite_stages(spark, folder):
    skills = run_statement(folder, "current_skills")
    nodes = [
        (
            wp_id,
            *(
                [skill for *key, skill in skills if key == [wp_id, role]]
                for role in ("needs", "teaches")
            ),
        )
        for (wp_id,) in run_statement(folder, "usable_markup_polls", "DISTINCT wp_id")
    ]
    assert to_multiset(prerequisite_stages(spark, folder)) == Counter(
        reference_stages(nodes)
    )
