import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import reference_connected_components
from tests.support import create_df, rows, settings
from tiffin.llm.buckets import cluster_buckets
from tiffin.llm.tasks import rebatch_by_bytes, rebatch_by_key
from tiffin.llm.union_find import EDGE_SCHEMA, DisjointSets, union_find

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def expected_forest(edges):
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    return sorted((node, root) for node, root in roots.items() if node != root)


@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20)), min_size=1))
def test_disjoint_sets_use_min_node_as_root(edges):
    sets = DisjointSets(np.array(edges).ravel())
    sets.union(np.arange(0, 2 * len(edges), 2), np.arange(1, 2 * len(edges), 2))
    assert list(
        zip(*sets.forest().to_pydict().values(), strict=True)
    ) == expected_forest(edges)


@given(
    st.lists(st.integers(0, 6)),
    st.integers(1, 5),
    st.integers(1, 9),
    st.integers(1, 12),
)
def test_rebatching_preserves_rows_and_does_not_split_groups(
    keys, batch_rows, min_rows, block_bytes
):
    table = pa.table({"key": sorted(keys), "text": ["x" * key for key in keys]})
    batches = table.to_batches(batch_rows)
    key_batches = list(rebatch_by_key(batches, "key", min_rows))
    byte_batches = list(rebatch_by_bytes(batches, block_bytes))
    for rebatched in (key_batches, byte_batches):
        assert [
            row for batch in rebatched for row in batch.to_pylist()
        ] == table.to_pylist()
    assert all(
        left["key"][-1] != right["key"][0] for left, right in pairwise(key_batches)
    )
    assert all(
        len("".join(batch["text"].to_pylist()[:-1])) < block_bytes
        for batch in byte_batches
    )


def test_union_find_merges_chain_and_star_graphs_across_partitions(spark):
    shuffled_nodes = random.Random(1).sample(range(1000, 1200), 200)
    edges = [
        *pairwise(range(200)),
        *pairwise(shuffled_nodes),
        *((999, node) for node in range(500, 700)),
        (-5, -9),
        (-5, -9),
    ]
    edges_df = create_df(spark, EDGE_SCHEMA, [(max(edge), min(edge)) for edge in edges])
    with settings(spark, NO_COALESCE_CONF):
        forest_df = union_find(edges_df.repartition(8), links_per_task=50)
    assert rows(forest_df) == expected_forest(edges)


def test_oversized_buckets_are_split_without_losing_edges(spark):
    def matcher(members, offsets):
        assert np.diff(offsets).max() < 100
        nodes = members["node"].to_numpy()
        for start, end in pairwise(offsets):
            left, right = np.nonzero(
                abs(nodes[start:end, None] - nodes[start:end]) <= 4
            )
            yield left + start, right + start

    rng = random.Random(2)
    buckets = [rng.sample(range(1000), size) for size in (300, 40, 2, 1)]
    records = [(bucket, node) for bucket, nodes in enumerate(buckets) for node in nodes]
    members_df = create_df(spark, "bucket bigint, node bigint", records)
    edges = [
        (a, b)
        for nodes in buckets
        for a, b in combinations(nodes, 2)
        if abs(a - b) <= 4
    ]
    assert rows(cluster_buckets(members_df, matcher, slice_size=20)) == expected_forest(
        edges
    )
