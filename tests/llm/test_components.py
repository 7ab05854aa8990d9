import random

import pytest

from marketmesh.llm import components
from marketmesh.storage.scratch import save


def reference_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            component_by_node[src] |= component_by_node[dst]
            component_by_node.update(
                dict.fromkeys(component_by_node[dst], component_by_node[src])
            )
    return {node: min(component) for node, component in component_by_node.items()}


@pytest.mark.parametrize("task_links", [500_000, 120])
def test_components_of_chains_stars_and_isolated_nodes(spark, monkeypatch, task_links):
    monkeypatch.setattr(components, "TASK_LINKS", task_links)
    chain = random.Random(1).sample(range(-200, 200), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(300, 500)),
        (600, 600),
    ]
    nodes_df = spark.range(-200, 610).selectExpr("id AS item", "id AS first_id")
    saved_edges = save(spark.createDataFrame(edges, "src long, dst long"))
    actual_df = components.with_component_ids(nodes_df, "item", saved_edges).select(
        "item", "component_id"
    )
    assert sorted(actual_df.collect()) == sorted(
        reference_components(range(-200, 610), edges).items()
    )
