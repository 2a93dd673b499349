import random
from itertools import pairwise

from lendsight.operators.components import union_find
from lendsight.sources.tables import create_local_df
from tests.support import assert_same_rows

EDGES_SCHEMA = "node bigint, other bigint"


def test_long_chains_and_large_stars_resolve_to_min_node_id(spark):
    shuffled_nodes = random.Random(1).sample(range(1000, 1040), 40)
    edges = [
        *pairwise(range(100)),
        *pairwise(shuffled_nodes),
        *((9000, leaf) for leaf in range(5000, 9000)),
    ]
    roots_df = union_find(
        create_local_df(
            spark, [*edges, *edges, (7, 7), (-5, -5), (None, 3)], EDGES_SCHEMA
        )
    )
    components = range(100), range(1000, 1040), range(5000, 9001)
    assert_same_rows(
        roots_df,
        [(node, component[0]) for component in components for node in component[1:]],
    )


def test_empty_edge_list_returns_no_rows(spark):
    assert union_find(create_local_df(spark, [], EDGES_SCHEMA)).collect() == []
