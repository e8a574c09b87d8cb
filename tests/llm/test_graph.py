"""Test connected components against a set-merging reference implementation."""

from itertools import pairwise

import pytest

from crashmart.llm.graph import find_connected_components
from tests.llm.corpus import get_component_ids


@pytest.mark.usefixtures("either_route")
def test_matches_reference_on_path_star_and_random_graphs(spark, rng):
    edges = [
        *pairwise(range(150)),
        *((-1, leaf) for leaf in range(1000, 1100)),
        (2**63 - 1, -(2**63)),
        (7000, 7000),
    ]
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(100)
    ]
    actual = find_connected_components(
        spark.createDataFrame(edges, "a BIGINT, b BIGINT").repartition(4)
    ).df.collect()
    expected = get_component_ids({node for edge in edges for node in edge}, edges)
    assert sorted(node for node, _ in actual) == sorted(expected)
    assert get_component_ids(expected, actual) == expected
    assert len({component for _, component in actual}) == len(set(expected.values()))


def test_empty_edge_list_returns_no_components(spark):
    assert (
        find_connected_components(
            spark.createDataFrame([], "a BIGINT, b BIGINT")
        ).df.collect()
        == []
    )
