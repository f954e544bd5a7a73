import random

import pytest

from cabstand.operators import graphs
from cabstand.operators.concurrency import map_concurrently
from cabstand.operators.frames import create_literal_df
from cabstand.schemas import LONG, build_schema
from tests import brute_force
from tests.helpers import collect_sorted_rows

GRAPHS = {
    "dead ends and loops": [(1, 1, 5), (1, 2, 1), (2, 3, 7), (4, 3, 1), (-5, 2**40, 2)],
    "separate cycles": [
        (0, 1, 1),
        (1, 2, 1),
        (2, 1, 3),
        (3, 4, 2),
        (4, 5, 2),
        (5, 3, 2),
    ],
    "equal costs": [(1, 2, 1), (2, 3, 1), (3, 4, 2), (1, 3, 2), (1, 4, 9), (4, 1, 1)],
    "no edges": [],
}


def test_page_rank_matches_brute_force(spark):
    def compute_page_rank(edges):
        edges_df = create_literal_df(
            spark, edges, build_schema(source=LONG, target=LONG, weight=LONG)
        )
        return dict(collect_sorted_rows(graphs.page_rank(edges_df)))

    for name, scores in zip(
        GRAPHS, map_concurrently(spark, compute_page_rank, GRAPHS.values())
    ):
        assert scores == pytest.approx(
            brute_force.page_rank(GRAPHS[name]), abs=1e-9
        ), name


@pytest.mark.parametrize("name", GRAPHS)
def test_shortest_paths_prefer_fewer_hops_at_equal_cost(spark, name):
    edges_df = create_literal_df(
        spark, GRAPHS[name], build_schema(source=LONG, target=LONG, cost=LONG)
    )
    assert collect_sorted_rows(
        graphs.shortest_paths(edges_df)
    ) == brute_force.shortest_paths(GRAPHS[name])


@pytest.mark.parametrize("doubling_nodes", [0, 100])
def test_shortest_paths_match_brute_force_with_and_without_path_doubling(
    spark, monkeypatch, doubling_nodes
):
    monkeypatch.setattr(graphs, "DOUBLING_NODES", doubling_nodes)
    rng = random.Random(0)
    pairs = {(rng.randrange(25), rng.randrange(25)) for _ in range(70)}
    edges = [(*pair, rng.choice([1, 2, 3, 30])) for pair in sorted(pairs)]
    edges_df = create_literal_df(
        spark, edges, build_schema(source=LONG, target=LONG, cost=LONG)
    )
    assert collect_sorted_rows(
        graphs.shortest_paths(edges_df)
    ) == brute_force.shortest_paths(edges)


def test_pointer_components_handle_long_chains_and_cycles(spark):
    node_ids = random.Random(0).sample(range(-500, 500), 171)
    chain = node_ids[:100]
    cycle = node_ids[100:170]
    isolated_node = node_ids[170]
    pointers = [
        *zip(chain, chain[1:]),
        (chain[-1], chain[-2]),
        (isolated_node, isolated_node),
    ]
    pointers += zip(cycle, cycle[1:] + cycle[:1])
    schema = build_schema(node=LONG, target=LONG)
    components_df = graphs.pointer_components(
        create_literal_df(spark, pointers, schema)
    )
    expected = dict.fromkeys(chain, min(chain[-2:])) | dict.fromkeys(cycle, min(cycle))
    assert dict(collect_sorted_rows(components_df)) == expected | {
        isolated_node: isolated_node
    }
