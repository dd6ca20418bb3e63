"""Build a Merkle manifest of a corpus, with an inclusion proof for every document.

Each source has a tree over its documents, and a top-level tree combines the sources. A *run* is an internal node:
up to ``fan_out`` consecutive nodes of one level, and the digest of their digests. Proofs are built by pointer
jumping. Every run holds the sibling digests on its path to some ancestor, and each self-join appends that
ancestor's own segment, doubling the path length. The leaves of a run share all but their first proof step, so
they are joined last, which avoids shuffling a full proof per document.

Digests are SHA-256 in lowercase hexadecimal, and parent nodes hash those hex strings.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.operators.joins import lookup_join
from tiffin.operators.ordered import lead, running_sum, scan
from tiffin.storage.files import Location, create_parquet_writer
from tiffin.storage.scratch import Scratch, materialize

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# A source's tree id is "+" followed by the source, or "" for null, so tree ids sort in the same order as sources.
_SOURCE_TREE_EXPR = "coalesce('+' || source, '')"
_TOP_TREE_EXPR = "'top'"
# Ancestors near the root are hot join keys. Salt by blocks of adjacent runs so each block joins its own replica.
_SALT_EXPR = "pmod(xxhash64(tree, position DIV 256), 4096)"


@dataclass(frozen=True)
class Manifest:
    """A Merkle tree stored as ``leaves``, each with its ``run`` and ``slot``, and ``runs`` with their paths to the root."""

    fields: tuple[str, ...]
    leaves: DataFrame
    runs: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Manifest:
        location = Location(spark, folder)
        fields = tuple((location / "fields.txt").read_text().splitlines())
        return cls(
            fields,
            *(
                spark.read.parquet((location / part).path)
                for part in ("leaves", "runs")
            ),
        )

    def save(self, folder: str) -> None:
        """Write the manifest to a new folder. A partially written manifest cannot be loaded."""
        location = Location(self.leaves.sparkSession, folder)
        create_parquet_writer(self.leaves).save((location / "leaves").path)
        create_parquet_writer(self.runs).save((location / "runs").path)
        (location / "fields.txt").create_text("\n".join(self.fields))

    def proofs(self) -> DataFrame:
        """Return ``doc_id``, ``leaf``, the source's ``subroot``, ``root`` and ``proof`` for every leaf.

        A proof has one step per level, holding the concatenated sibling digests ``before`` and ``after`` the node.
        """
        return self._with_proofs(self.leaves)

    def verify(self, docs: DataFrame) -> DataFrame:
        """Return :meth:`proofs` with the ``folded_root`` recomputed from ``docs`` and a ``verified`` flag.

        A leaf whose id is missing from ``docs`` gets a null ``folded_root`` and fails. For duplicate ids, a leaf uses
        the row with a matching digest if any, otherwise the lowest digest. Ids not in the manifest are ignored.
        """
        join_key = _encode_field("doc_id").alias("identity")
        doc_digests = materialize(
            docs.select(join_key, leaf_digest(self.fields).alias("leaf")).distinct()
        )
        leaves = lookup_join(
            self.leaves.select("*", join_key),
            doc_digests.selectExpr("*", "leaf AS own"),
            doc_digests.columns,
        )
        leaves = lookup_join(
            leaves,
            doc_digests.groupBy("identity").agg(F.min("leaf").alias("other")),
            "identity",
        )
        return (
            self._with_proofs(leaves, "coalesce(own, other) AS offered")
            .withColumn(
                "folded_root", compute_root_from_proof(F.col("offered"), F.col("proof"))
            )
            .selectExpr("* EXCEPT (offered)", "folded_root <=> root AS verified")
        )

    def _with_proofs(self, leaves: DataFrame, *extra_exprs: str) -> DataFrame:
        proof_expr = f"concat({_proof_step_sql('slot')}, segment) AS proof"
        return leaves.join(self.runs, "run").selectExpr(
            "doc_id", "leaf", "subroot", "root", proof_expr, *extra_exprs
        )


def build_manifest(
    docs: DataFrame, fields: Sequence[str] = DOCUMENT_FIELDS, fan_out: int = 16
) -> Manifest:
    """Build a manifest over the ``fields`` of every row in ``docs``.

    Leaves are sorted by ``doc_id`` within a ``source``, and sources in byte order, both with nulls first.
    Every row is a leaf, including duplicates, and rows that share an id are ordered by digest. A single-node tree
    has that node as its root, whereas a trailing single-node run is hashed as usual. Empty input yields no leaves.
    """
    if fan_out < 2:
        raise ValueError(f"a tree needs a fan-out of at least 2, got {fan_out}")
    with Scratch(docs.sparkSession) as scratch:
        hashed_docs = docs.select(
            F.expr(f"{_SOURCE_TREE_EXPR} AS tree"),
            "doc_id",
            leaf_digest(fields).alias("digest"),
        )
        leaves = _add_positions(
            scratch.keep(
                hashed_docs.withColumn("copy", F.monotonically_increasing_id())
            )
        )
        source_levels = _build_levels(
            leaves.withColumn("node", F.lit("")), fan_out, scratch
        )
        subroots = (
            _union_all(source_levels)
            .filter("is_root")
            .selectExpr(f"{_TOP_TREE_EXPR} AS tree", "tree AS source", "digest", "node")
        )
        top_levels = _build_levels(_add_positions(subroots), fan_out, scratch)

        pointers = scratch.keep(_build_parent_pointers(source_levels, top_levels))
        for _ in range((len(source_levels) + len(top_levels) - 1).bit_length()):
            pointers = scratch.keep(_jump_pointers(pointers))
        runs = source_levels[0].join(pointers, "node")
        runs = materialize(
            runs.selectExpr(
                "node AS run", "digests", "is_lone", "segment", "subroot", "root"
            )
        )
    position_exprs = (
        f"{_node_id_sql(1, f'position DIV {fan_out}')} AS run",
        f"int(position % {fan_out}) AS slot",
    )
    return Manifest(
        tuple(fields),
        leaves.selectExpr("doc_id", "digest AS leaf", *position_exprs),
        runs,
    )


def leaf_digest(fields: Sequence[str] = DOCUMENT_FIELDS) -> Column:
    """Return a row's digest. Each field is encoded as ``-`` if null, otherwise as ``<byte length>:<text>``."""
    return F.sha2(F.concat(*map(_encode_field, fields)), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root digest from a leaf and its proof."""
    return F.aggregate(
        proof,
        leaf,
        lambda digest, step: F.sha2(F.concat(step.before, digest, step.after), 256),
    )


def proof_digest(proof: Column) -> Column:
    """Return the digest of all siblings in a proof, level by level and from left to right."""
    return F.sha2(
        F.array_join(
            F.transform(proof, lambda step: F.concat(step.before, step.after)), ""
        ),
        256,
    )


def _encode_field(name: str) -> Column:
    text = F.col(name).cast("string")
    return F.coalesce(
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")
    )


def _node_id_sql(level: int, position: str) -> str:
    return f"concat_ws(':', '{level}', string({position}), tree)"


def _proof_step_sql(slot: str) -> str:
    """Return SQL for the proof segment from the child at ``slot`` to its parent run."""
    before = f"slice(digests, 1, {slot})"
    after = f"slice(digests, {slot} + 2, size(digests))"
    step = f"named_struct('before', array_join({before}, ''), 'after', array_join({after}, ''))"
    return f"IF(is_lone, array(), array({step}))"


def _add_positions(nodes: DataFrame) -> DataFrame:
    """Add each node's ``position`` within its ``tree``, ordered by the other columns, and an ``is_last`` flag."""
    order_cols = [name for name in nodes.columns if name != "tree"]
    numbered_nodes = scan(
        nodes, ["tree"], order_cols, so_far=running_sum("1L"), successor=lead("true")
    )
    return numbered_nodes.selectExpr(
        *nodes.columns, "so_far - 1 AS position", "successor IS NULL AS is_last"
    )


def _build_levels(nodes: DataFrame, fan_out: int, scratch: Scratch) -> list[DataFrame]:
    """Build the runs of each level above ``nodes`` until every tree is reduced to its root."""
    levels: list[DataFrame] = []
    while True:
        runs = (
            nodes.selectExpr(
                "tree", "is_last", "struct(position, digest, node) AS member"
            )
            .groupBy("tree", F.expr(f"member.position DIV {fan_out} AS position"))
            .agg(
                F.expr("sort_array(collect_list(member)) AS members"),
                F.expr("bool_or(is_last) AS is_last"),
            )
            .selectExpr(
                "* EXCEPT (members)",
                f"{_node_id_sql(len(levels) + 1, 'position')} AS node",
                "members.node AS children",
                "members.digest AS digests",
                "is_last AND position = 0 AS is_root",
                "is_root AND size(digests) = 1 AS is_lone",
                "IF(is_lone, digests[0], sha2(array_join(digests, ''), 256)) AS digest",
            )
        )
        runs, metrics = scratch.keep_and_measure(
            runs, F.expr("count_if(NOT is_root) AS unfinished")
        )
        levels.append(runs)
        if not metrics["unfinished"]:
            return levels
        nodes = runs.filter("NOT is_root")


def _build_parent_pointers(
    source_levels: Sequence[DataFrame], top_levels: Sequence[DataFrame]
) -> DataFrame:
    """Return every run with its parent as ``ancestor`` (null for the root). Subroots and the root carry their digests."""

    def explode_children(
        runs: DataFrame, subroot_expr: str = "string(NULL)"
    ) -> DataFrame:
        return runs.selectExpr("*", "posexplode(children) AS (slot, child)").selectExpr(
            "child AS node",
            "node AS ancestor",
            f"{_SALT_EXPR} AS salt",
            f"{_proof_step_sql('slot')} AS segment",
            f"{subroot_expr} AS subroot",
            "string(NULL) AS root",
        )

    root = top_levels[-1].selectExpr("node", "NULL", "0", "array()", "NULL", "digest")
    return _union_all(
        [
            explode_children(top_levels[0], "digests[slot]"),
            *map(explode_children, [*source_levels[1:], *top_levels[1:]]),
            root,
        ]
    )


def _jump_pointers(pointers: DataFrame) -> DataFrame:
    """Point every run at its ancestor's ancestor."""
    ancestors = pointers.selectExpr(
        "node AS ancestor", "struct(ancestor, segment, subroot, root) AS ahead"
    )
    unresolved = pointers.filter("ancestor IS NOT NULL")
    salted_ancestors = (
        unresolved.select("ancestor", "salt").distinct().join(ancestors, "ancestor")
    )
    updated_pointers = lookup_join(
        unresolved, salted_ancestors, ["ancestor", "salt"], "inner"
    ).selectExpr(
        "node",
        "ahead.ancestor",
        "salt",
        "concat(segment, ahead.segment) AS segment",
        "coalesce(subroot, ahead.subroot) AS subroot",
        "ahead.root",
    )
    return updated_pointers.unionByName(pointers.filter("ancestor IS NULL"))


def _union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs)
