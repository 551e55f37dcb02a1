"""Test connected components against an in-memory breadth-first search."""

import random

from tests.llm.corpus import reference_component_ids
from thumbcast.frames import create_local_df
from thumbcast.llm.graph import EDGES_SCHEMA, connected_components


def test_star_chain_and_isolated_vertices_match_reference_across_partitions(spark):
    rng = random.Random(0)
    star = [(0, leaf) for leaf in range(3000)]
    chain = [(vertex, vertex + 1) for vertex in range(3000, 3040)]
    edges = [
        *star,
        *star[:50],
        *chain,
        *(rng.sample(range(3100, 3400), 2) for _ in range(100)),
    ]
    ids = rng.sample(range(3500), 3500)
    vertices_df = create_local_df(spark, enumerate(ids), "vertex long, id long")
    result_df = connected_components(
        vertices_df, create_local_df(spark, edges, EDGES_SCHEMA).repartition(7)
    )
    assert [
        row.component_id for row in result_df.orderBy("vertex").collect()
    ] == reference_component_ids(ids, edges)
