"""Find connected components of similar items, assuming similar items share at least one bucket.

Each task processes at most two slices of a bucket and emits a spanning forest instead of all matching
pairs. The first pass compares items within each slice. Because each bucket is sliced differently, this
usually connects a large group of near-duplicates in linear time. The second pass compares only the items
outside an oversized bucket's largest component against all of its slices. Every skipped pair is already
connected, so the components are the same as if all pairs within each bucket had been compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm.ragged import find_run_offsets
from tiffin.llm.tasks import Batches, map_batches, rebatch_by_key
from tiffin.llm.union_find import EDGE_SCHEMA, DisjointSets, union_find
from tiffin.operators.joins import lookup_join
from tiffin.storage.scratch import Scratch

# Takes a batch and its group offsets, and yields the row indices of matching pairs within each group.
Matcher = Callable[
    [pa.RecordBatch, np.ndarray], Iterable[tuple[np.ndarray, np.ndarray]]
]


def cluster_buckets(
    members: DataFrame, matcher: Matcher, slice_size: int, weight: str = "1"
) -> DataFrame:
    """Return each non-root ``node`` with the smallest node in its component as ``parent``.

    ``members`` must be unique on the integer columns ``bucket`` and ``node`` and include any columns that
    ``matcher`` needs. It is scanned several times. ``weight`` is a SQL expression for a member's size. The
    total weight per slice is at most ``slice_size`` on average.
    """
    payload_cols = [name for name in members.columns if name != "bucket"]
    with Scratch(members.sparkSession) as scratch:
        slice_counts = members.groupBy("bucket").agg(
            F.expr(f"ceil(sum({weight}) / {slice_size}) AS slices")
        )
        oversized_buckets, metrics = scratch.keep_and_measure(
            slice_counts.filter("slices > 1"), F.count("*").alias("buckets")
        )
        sliced = lookup_join(members, oversized_buckets, "bucket").selectExpr(
            "xxhash64(bucket, pmod(xxhash64(bucket, node), coalesce(slices, 1))) AS tile",
            "node AS parent",
            *payload_cols,
        )
        forest = union_find(_match_tiles(sliced, matcher))
        if not metrics["buckets"]:
            return forest

        candidates = lookup_join(
            lookup_join(members, oversized_buckets, "bucket", "inner"), forest, "node"
        )
        candidates = scratch.keep(
            candidates.withColumn("parent", F.coalesce("parent", "node"))
        )
        multi_component_buckets, metrics = scratch.keep_and_measure(
            _find_multi_component_buckets(candidates, slice_size, weight),
            F.count("*").alias("buckets"),
        )
        if not metrics["buckets"]:
            return forest
        tiles = _build_candidate_tiles(
            lookup_join(candidates, multi_component_buckets, "bucket", "inner")
        ).select("tile", "parent", *payload_cols)
        return union_find(_match_tiles(tiles, matcher).union(forest))


def _find_multi_component_buckets(
    members: DataFrame, slice_size: int, weight: str
) -> DataFrame:
    """Return multi-component buckets with their largest component (``main``) and slice counts for it and the rest."""
    components = members.groupBy("bucket", "parent").agg(
        F.expr(f"sum({weight}) AS size")
    )
    buckets = components.groupBy("bucket").agg(
        F.expr("max(struct(size, parent)) AS main"), F.sum("size").alias("size")
    )
    return buckets.filter("size > main.size").selectExpr(
        "bucket",
        "main.parent AS main",
        f"ceil(main.size / {slice_size}) AS main_slices",
        f"ceil((size - main.size) / {slice_size}) AS stray_slices",
    )


def _build_candidate_tiles(members: DataFrame) -> DataFrame:
    """Build a tile for each pair of slices in a bucket where at least one is outside the main component.

    Slices outside the main component (``stray_slices``) are numbered first.
    """
    hash_expr = "xxhash64(node, bucket)"
    own_slice_expr = f"IF(parent = main, stray_slices + pmod({hash_expr}, main_slices), pmod({hash_expr}, stray_slices))"
    other_slices_expr = (
        "sequence(0L, stray_slices + IF(parent = main, 0, main_slices) - 1)"
    )
    paired = members.selectExpr(
        "*",
        f"{own_slice_expr} AS own_slice",
        f"explode({other_slices_expr}) AS other_slice",
    )
    return paired.selectExpr(
        "*",
        "xxhash64(bucket, least(own_slice, other_slice), greatest(own_slice, other_slice)) AS tile",
    )


def _match_tiles(tiles: DataFrame, matcher: Matcher) -> DataFrame:
    """Return edges between the components (``parent``) of matching members, omitting known connections."""
    partitioned = tiles.repartition("tile").sortWithinPartitions("tile")
    return map_batches(
        partitioned, partial(_build_spanning_forests, matcher), EDGE_SCHEMA
    )


def _build_spanning_forests(
    matcher: Matcher, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "tile"):
        sets = DisjointSets(batch["parent"].to_numpy())
        for left, right in matcher(batch, find_run_offsets(batch["tile"].to_numpy())):
            sets.union(left, right)
        yield sets.forest()
