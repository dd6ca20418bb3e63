"""Distributed union-find for edge lists too large for a single machine."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm.tasks import Batches, map_batches, rebatch_by_key
from tiffin.operators.components import is_star_forest
from tiffin.operators.joins import lookup_join
from tiffin.storage.scratch import Scratch

EDGE_SCHEMA = "node bigint, parent bigint"


class DisjointSets:
    """Task-local disjoint sets of integer nodes, indexed by position in ``nodes``. Equal nodes start in one set."""

    def __init__(self, nodes: np.ndarray) -> None:
        self._nodes, self._slots = np.unique(nodes, return_inverse=True)
        self._roots = np.arange(len(self._nodes))

    def union(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union pairs in bulk: attach each root to its smallest adjacent root, then compress all paths."""
        left = self._slots[left]
        right = self._slots[right]
        while (unmerged := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[unmerged]]
            right = self._roots[right[unmerged]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents

    def forest(self) -> pa.RecordBatch:
        """Return each non-root ``node`` with the smallest node in its set as ``parent``."""
        non_root = self._roots != np.arange(len(self._roots))
        return pa.record_batch(
            {
                "node": self._nodes[non_root],
                "parent": self._nodes[self._roots[non_root]],
            }
        )


def union_find(edges: DataFrame, links_per_task: int = 1 << 20) -> DataFrame:
    """Return one row per ``node``, with ``parent`` set to the smallest node in its connected component.

    Input edges must point from ``node`` to a smaller ``parent``. Each task first unions the edges in its input
    partition. Until every component is a star, each iteration halves all paths with a join, repartitions by
    ``node`` and unions again. Partitioning by child keeps a very large component spread across the cluster,
    and each task assigns a node at most one parent.
    """

    def union_locally(df: DataFrame) -> DataFrame:
        return map_batches(
            df.sortWithinPartitions("node"),
            partial(_union_partition, links_per_task),
            EDGE_SCHEMA,
        )

    scratch = Scratch(edges.sparkSession)
    edges, metrics = scratch.keep_and_measure(
        edges.select("node", "parent"), F.count("*").alias("links")
    )
    forest = scratch.keep(
        union_locally(edges.coalesce(metrics["links"] // links_per_task + 1))
    )
    while not is_star_forest(forest.toDF("high", "low")):
        with scratch:
            scratch = Scratch(edges.sparkSession)
            forest = scratch.keep(
                union_locally(_halve_paths(forest).repartition("node"))
            )
    return forest


def _halve_paths(forest: DataFrame) -> DataFrame:
    grandparents = (
        forest.groupBy("node")
        .agg(F.min("parent").alias("grandparent"))
        .withColumnRenamed("node", "parent")
    )
    return lookup_join(forest, grandparents, "parent").selectExpr(
        "node", "coalesce(grandparent, parent) AS parent"
    )


def _union_partition(links_at_once: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    for edges in rebatch_by_key(batches, "node", links_at_once):
        sets = DisjointSets(
            np.concatenate([edges["node"].to_numpy(), edges["parent"].to_numpy()])
        )
        sets.union(np.arange(len(edges)), np.arange(len(edges)) + len(edges))
        yield sets.forest()
