import random
from collections import defaultdict

from crashmart.operators.columns import create_small_dataframe
from crashmart.operators.components import connected_components
from tests.brute_force import find_connected_components


def collect_components(spark, edges):
    nodes_by_component = defaultdict(list)
    for node, component in connected_components(
        create_small_dataframe(spark, edges, "a BIGINT, b BIGINT")
    ).df.collect():
        nodes_by_component[component].append(node)
    return sorted(map(sorted, nodes_by_component.values()))


def test_components_match_brute_force_on_chain_star_and_random_graphs(spark):
    rng = random.Random(6)
    chain = [(node, node + 1) for node in range(60)]
    star = [(-1, -leaf) for leaf in range(2, 40)]
    random_edges = [tuple(rng.sample(range(100, 160), 2)) for _ in range(35)]
    edges = {*chain, *star, *random_edges}
    nodes = sorted({node for edge in edges for node in edge})
    assert collect_components(spark, [*edges, *chain]) == find_connected_components(
        nodes, lambda a, b: {(a, b), (b, a)} & edges
    )


def test_node_with_only_self_loop_has_no_component(spark):
    assert collect_components(spark, [(1, 1)]) == []
