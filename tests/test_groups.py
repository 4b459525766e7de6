"""Tests for connected components and convoy detection in traffic too dense to enumerate all pairs."""

import itertools
import random
from collections import defaultdict

import pytest

from lanewise.operators import convoys
from lanewise.operators.groups import connected_components
from lanewise.plans import roads, roads_sql
from tests.comparison import assert_same_rows, find_reference_components, query_sql_rows
from tests.tables import append_rows, make_position


def test_merges_components_across_chunks(spark):
    rng = random.Random(3)
    edges_by_scope = {
        "chain": list(itertools.pairwise(rng.sample(range(300), 300))),
        "star": [(0, leaf) for leaf in range(200)],
        "sparse": [(rng.randrange(300), rng.randrange(300)) for _ in range(150)],
    }
    rows = [(scope, a, b) for scope, edges in edges_by_scope.items() for a, b in edges]
    edges_df = spark.createDataFrame(rows, "scope string, a long, b long")

    actual = defaultdict(lambda: defaultdict(list))
    for scope, node, component in connected_components(
        edges_df, ["scope"], 60
    ).collect():
        actual[scope][component].append(node)
    for scope, edges in edges_by_scope.items():
        expected = sorted(map(sorted, find_reference_components(edges)))
        assert sorted(map(sorted, actual[scope].values())) == expected


@pytest.fixture(scope="module")
def crowded(tmp_path_factory):
    """Write a stable dense group, one that disperses just too soon, transient vehicles and pairs."""
    rng = random.Random(5)
    rows = []
    for cycle, i in itertools.product(range(8), range(40)):
        offset_s = 2 * cycle
        rows.append(make_position(f"stays{i}", offset_s, 100 + cycle + i % 3))
        rows.append(
            make_position(f"parts{i}", offset_s, 500 if cycle < 4 else 600 + i * 10)
        )
        rows.append(
            make_position(f"drifts{i}", offset_s, 94 + cycle + rng.randrange(16))
        )
        rows.append(
            make_position(f"pairs{i}", offset_s, 3 + i // 2 * 12 + i % 2, lane=1)
        )
    return append_rows(tmp_path_factory.mktemp("crowded"), positions=rows)


def test_only_dense_groups_use_dense_strategy_instead_of_pair_enumeration(
    spark, crowded, tiny_groups, monkeypatch
):
    def spy_on(name):
        original = getattr(convoys, name)

        def spy(entries_df, *args):
            prefixes_by_strategy[name] = {
                row.plate.rstrip("0123456789") for row in entries_df.collect()
            }
            return original(entries_df, *args)

        monkeypatch.setattr(convoys, name, spy)

    prefixes_by_strategy = {}
    spy_on("_links")
    spy_on("_links_in_crowds")
    monkeypatch.setattr(convoys, "MAX_LISTED_CROWD", 16)
    expected = query_sql_rows(crowded, roads_sql.CONVOY_GROUPS)
    assert_same_rows(roads.convoy_groups(spark, crowded), expected)
    assert (
        "stays" not in prefixes_by_strategy["_links"]
        and "pairs" not in prefixes_by_strategy["_links_in_crowds"]
    )
    assert {row["plate"].rstrip("0123456789") for row in expected} == {
        "stays",
        "drifts",
        "pairs",
    }


def test_dense_strategy_matches_reference_sql_on_edge_case_data(
    spark, awkward, monkeypatch
):
    monkeypatch.setattr(convoys, "MAX_LISTED_CROWD", 1)
    expected = query_sql_rows(awkward, roads_sql.CONVOY_GROUPS)
    assert_same_rows(roads.convoy_groups(spark, awkward), expected)
