from itertools import pairwise
from random import Random

from indexwarden.operators.graphs import connected_components, resolve_chains
from tests.builders import make_df, collect_sorted_rows

EDGE_SCHEMA = "a bigint, b bigint"


def test_connected_components_of_long_paths_stars_and_cycles(spark):
    nodes = Random(3).sample(range(-500, 500), 460)
    path = nodes[:300]
    star = nodes[300:450]
    cycle = nodes[450:]
    edges = [
        *pairwise(path),
        *((star[0], node) for node in star),
        *pairwise([*cycle, cycle[0]]),
    ]
    expected = [
        (node, min(component))
        for component in (path, star, cycle)
        for node in component
        if node != min(component)
    ]
    components_df = connected_components(
        make_df(spark, [*edges, *edges[:9], (7000, None)], EDGE_SCHEMA), "a", "b"
    )
    assert collect_sorted_rows(components_df) == sorted(expected)


def test_resolve_chains_matches_sequential_traversal(spark):
    rng = Random(4)
    successors = {node: rng.randrange(90) for node in range(80)}
    successors |= dict(pairwise(range(1000, 1300)))
    successors |= dict(pairwise([*range(2000, 2100), 2064]))

    def traverse_chain(node):
        for n_steps in range(len(successors) + 1):
            if node not in successors:
                return node, n_steps, False
            node = successors[node]
        return None, None, True

    resolved_df = resolve_chains(
        make_df(spark, successors.items(), EDGE_SCHEMA), "a", "b"
    )
    assert collect_sorted_rows(resolved_df) == [
        (node, successors[node], *traverse_chain(node)) for node in sorted(successors)
    ]
