from __future__ import annotations

import random

import pytest

from tarnflow.operators.components import EDGES_PER_CHUNK, connected_components
from tests.support import create_df, sort_rows, collect_sorted_rows


def reference_components(edges: list[tuple]) -> list[tuple]:
    components: dict[int, frozenset] = {}
    for edge in edges:
        if None not in edge:
            merged = frozenset(edge).union(*(components.get(node, ()) for node in edge))
            components.update(dict.fromkeys(merged, merged))
    return sort_rows(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )


@pytest.mark.parametrize("chunk", [100, EDGES_PER_CHUNK])
def test_chains_stars_and_cycles_match_reference_across_chunk_sizes(
    spark, configure, chunk
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 4,
        }
    )
    rng = random.Random(4)
    shuffled_nodes = rng.sample(range(-500, 500), 300)
    edges = [
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *[(node, node + 1) for node in range(1000, 1100)],
        *[(2**63 - 1, leaf) for leaf in range(2000, 2100)],
        *[(rng.randrange(3000, 3200), rng.randrange(3000, 3200)) for _ in range(120)],
        *[(7000, 7000), (7001, None), (7002, 7003), (7003, 7002), (7002, 7003)],
    ]
    components_df = connected_components(
        create_df(spark, "a bigint, b bigint", edges), "a", "b", chunk
    )
    assert collect_sorted_rows(components_df) == reference_components(edges)
