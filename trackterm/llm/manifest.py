"""Build a Merkle manifest of a corpus: a root digest, one digest per source, and an inclusion proof per document.

Each source's documents, ordered by id, are the leaves of a tree whose root is that source's *subroot*. The subroots,
ordered by source, are the leaves of the tree under the corpus *root*. Until one node remains, each group of three
consecutive nodes (possibly fewer at the end) is replaced by the SHA-256 of their concatenated hex digests.

Each parent saves its hash state before consuming each child. To verify a document, hashing resumes from its slot's
state with the replacement digest and the right siblings, level by level, so left siblings are never rehashed. A hex
digest fills exactly one SHA-256 block, so each saved state is a true midstate.

Trees are partitioned into *tiles* a few levels deep. A task holds only one tile and its path to the root, regardless
of the size or number of sources.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackterm.llm.texts import list_array
from trackterm.operators.joins import join_null_safe, lookup_join
from trackterm.workspace import materialize, materialize_and_measure, scratch_scope

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FANOUT = 3
TILE_LEVELS = 7

_PROOF_STEP_TYPE = pa.struct({"slot": pa.int32(), "siblings": pa.list_(pa.string())})
_PROOF_FIELD = "proof array<struct<slot: int, siblings: array<string>>>"
_TILE_TYPE = "struct<tree: string, number: long>"
_TILE_ROOTS_SCHEMA = f"below {_TILE_TYPE}, size long, digest string"
_PATHS_SCHEMA = f"tile {_TILE_TYPE}, subroot string, {_PROOF_FIELD}"
_ENTRIES_SCHEMA = f"doc_id long, source string, leaf string, subroot string, root string, {_PROOF_FIELD}, folded_root string"


class Slot(NamedTuple):
    """A child's position in its parent, with the parent's hash state from just before that child."""

    number: int
    state: Any
    left: list[bytes]
    right: list[bytes]

    def fold(self, replacement: bytes) -> bytes:
        """Recompute the parent's digest with ``replacement`` in this slot."""
        state = self.state.copy()
        state.update(replacement)
        for sibling in self.right:
            state.update(sibling)
        return state.hexdigest().encode()


def hash_children(children: list[bytes]) -> tuple[bytes, list[Slot]]:
    state, slots = hashlib.sha256(), []
    for idx, child in enumerate(children):
        slots.append(Slot(idx, state.copy(), children[:idx], children[idx + 1 :]))
        state.update(child)
    return state.hexdigest().encode(), slots


class _Tile:
    """A Merkle subtree over consecutive nodes, extended toward the root along ``ancestor_path``.

    Row ``i`` of ``routes`` holds the indices into ``slots`` for the path from node ``i`` to ``top``.
    """

    def __init__(
        self, nodes: pa.Table, levels: int, ancestor_path: Sequence[dict] = ()
    ):
        self.nodes = nodes.sort_by("position")
        digests, tree_size = (
            self.nodes["digest"].cast(pa.binary()).to_pylist(),
            nodes["size"][0].as_py(),
        )
        self.slots: list[Slot] = []
        self.routes = np.empty((len(nodes), 0), np.int64)
        # Use the node count of the whole tree at this tier, so that a single trailing node is still hashed.
        for level in range(levels):
            if tree_size > FANOUT**level:
                parents = [
                    hash_children(digests[start : start + FANOUT])
                    for start in range(0, len(digests), FANOUT)
                ]
                self._add_level(
                    [slot for _, slots in parents for slot in slots], FANOUT**level
                )
                digests = [digest for digest, _ in parents]
        (self.top,) = digests
        for step in ancestor_path:
            siblings = [sibling.encode() for sibling in step["siblings"]]
            self.top, slots = hash_children(
                [*siblings[: step["slot"]], self.top, *siblings[step["slot"] :]]
            )
            self._add_level([slots[step["slot"]]], len(nodes))

    def _add_level(self, slots: list[Slot], nodes_per_slot: int) -> None:
        self.routes = np.column_stack(
            [
                self.routes,
                len(self.slots) + np.arange(len(self.routes)) // nodes_per_slot,
            ]
        )
        self.slots += slots

    def proofs(self) -> pa.Array:
        steps = pa.array(
            [(slot.number, slot.left + slot.right) for slot in self.slots],
            _PROOF_STEP_TYPE,
        )
        return list_array(
            steps.take(self.routes.ravel()),
            np.arange(len(self.routes) + 1) * self.routes.shape[1],
        )

    def fold(self, node_idx: int, digest: bytes) -> bytes:
        for slot_idx in self.routes[node_idx].tolist():
            digest = self.slots[slot_idx].fold(digest)
        return digest


def _compute_tile_root(levels: int, nodes: pa.Table) -> pa.Table:
    digest = pa.array([_Tile(nodes, levels).top], pa.string())
    return pa.table(
        {"below": nodes["tile"][:1], "size": nodes["size"][:1], "digest": digest}
    )


def _propagate_proofs(levels: int, nodes: pa.Table, paths: pa.Table) -> pa.Table:
    (path,) = paths.to_pylist() or [{"subroot": None, "proof": []}]
    tile = _Tile(nodes, levels, path["proof"])
    subroots = tile.nodes["subroot"].fill_null(pa.scalar(path["subroot"], pa.string()))
    return pa.table(
        {"tile": tile.nodes["below"], "subroot": subroots, "proof": tile.proofs()}
    )


def _build_tile_entries(levels: int, nodes: pa.Table, paths: pa.Table) -> pa.Table:
    (path,) = paths.to_pylist()
    tile = _Tile(nodes, levels, path["proof"])
    claims = tile.nodes["claim"].cast(pa.binary()).to_pylist()
    folded_roots = pa.array(
        [claim and tile.fold(idx, claim) for idx, claim in enumerate(claims)],
        pa.string(),
    )
    constants = {
        "source": path["tile"]["tree"],
        "subroot": path["subroot"],
        "root": tile.top,
    }
    leaf_cols = {
        "doc_id": tile.nodes["doc_id"],
        "leaf": tile.nodes["digest"],
        "proof": tile.proofs(),
        "folded_root": folded_roots,
    }
    return pa.table(
        leaf_cols
        | {
            name: pa.repeat(pa.scalar(value, pa.string()), len(nodes))
            for name, value in constants.items()
        }
    )


def _add_node_positions(nodes: DataFrame, *sort_cols: str) -> DataFrame:
    """Add each node's ``position`` in its ``tree`` and that tree's ``size``, without sorting a whole tree in one task."""
    with scratch_scope(nodes.sparkSession) as keep:
        partitioned = (
            materialize(nodes)
            .repartitionByRange("tree", *sort_cols)
            .sortWithinPartitions("tree", *sort_cols)
        )
        id_cols = {
            "range": F.spark_partition_id(),
            "row": F.monotonically_increasing_id(),
        }
        partitioned = materialize(partitioned.withColumns(id_cols))
        partition_stats = partitioned.groupBy("tree", "range").agg(
            F.count("*").alias("rows"), F.max("row").alias("last")
        )
        tree_window = Window.partitionBy("tree")
        offset = F.sum("rows").over(tree_window.orderBy("range")) - 1 - F.col("last")
        offsets = partition_stats.select(
            "tree",
            "range",
            offset.alias("shift"),
            F.sum("rows").over(tree_window).alias("size"),
        )
        position = (F.col("row") + F.col("shift")).alias("position")
        return keep(
            lookup_join(partitioned, offsets, ["tree", "range"]).select(
                *nodes.columns, position, "size"
            )
        )


def _encode_field(name: str) -> Column:
    value = F.col(name).cast("string")
    return F.coalesce(
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")
    )


def compute_leaf_hashes(docs: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Return ``(doc_id, source, leaf)`` for every row, without a shuffle. Texts of any length are hashed in full.

    Each field is encoded as its UTF-8 byte length, a colon and its value, or as a dash if it is null. Distinct rows
    therefore never share an encoding, and null is distinguished from the empty string.
    """
    leaf = F.sha2(F.concat(*map(_encode_field, fields)), 256)
    return docs.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string"), leaf.alias("leaf")
    )


class Manifest:
    """Merkle trees over ``(doc_id, source, leaf)`` rows from :func:`compute_leaf_hashes` or stored :meth:`proofs`.

    ``subroots`` is a DataFrame of ``(source, subroot)``, and ``root`` is the digest to publish, or None for empty
    input. Every row becomes a leaf, including duplicates. Null ids and the null source sort first, sources sort by
    their UTF-8 bytes, and rows with the same id sort by leaf hash.
    """

    def __init__(self, leaves: DataFrame, tile_levels: int = TILE_LEVELS):
        if tile_levels < 1:
            raise ValueError("tile_levels must be positive")
        self._levels, self._tiers = tile_levels, []
        leaves = leaves.select(
            F.col("source").alias("tree"), "doc_id", F.col("leaf").alias("digest")
        )
        subroots = self._grow(_add_node_positions(leaves, "doc_id", "digest"))
        subroots = subroots.select(
            "below",
            "digest",
            F.col("tree").alias("source"),
            F.col("digest").alias("subroot"),
        )
        self.subroots = subroots.select("source", "subroot")
        root_row = self._grow(
            _add_node_positions(subroots.withColumn("tree", F.lit("")), "source")
        ).first()
        self.root: str | None = root_row and root_row["digest"]

    def _grow(self, nodes: DataFrame) -> DataFrame:
        """Build tiers of tiles until each tree is reduced to its root, and return the roots."""
        levels = self._levels
        tile_width = FANOUT**self._levels
        while True:
            tier = nodes.withColumn(
                "tile",
                F.struct("tree", F.expr(f"position div {tile_width}").alias("number")),
            )
            self._tiers.append(tier)
            tiles = tier.select("tile", "position", "size", "digest").groupBy("tile")
            tile_roots = tiles.applyInArrow(
                lambda tile: _compute_tile_root(levels, tile), _TILE_ROOTS_SCHEMA
            )
            size = F.expr(f"(size - 1) div {tile_width} + 1").alias("size")
            tile_roots = tile_roots.select(
                "below",
                "digest",
                "below.tree",
                F.col("below.number").alias("position"),
                size,
            )
            nodes, metrics = materialize_and_measure(
                tile_roots, unfinished=F.count_if(F.col("size") > 1)
            )
            if not metrics["unfinished"]:
                return nodes

    def _entries(self, claims: DataFrame) -> DataFrame:
        """Propagate proof paths from the root down to every tile, and recompute the root from each leaf's ``claim``."""

        def cogroup_by_tile(
            nodes: DataFrame, paths: DataFrame, func: partial, schema: str
        ) -> DataFrame:
            tiles = nodes.groupBy("tile").cogroup(paths.groupBy("tile"))
            return tiles.applyInArrow(
                lambda tile_nodes, tile_paths: func(tile_nodes, tile_paths), schema
            )

        paths = claims.sparkSession.createDataFrame([], _PATHS_SCHEMA).limit(0)
        for tier in reversed(self._tiers[1:]):
            with_subroot = (
                tier
                if "subroot" in tier.columns
                else tier.withColumn("subroot", F.lit(None).cast("string"))
            )
            paths = cogroup_by_tile(
                with_subroot,
                paths,
                partial(_propagate_proofs, self._levels),
                _PATHS_SCHEMA,
            )
        return cogroup_by_tile(
            claims, paths, partial(_build_tile_entries, self._levels), _ENTRIES_SCHEMA
        )

    def proofs(self) -> DataFrame:
        """Return ``(doc_id, source, leaf, subroot, root, proof)`` for every leaf.

        A proof has one step per level up to the root: the ``siblings`` from left to right, and the ``slot`` among them.
        """
        return self._entries(
            self._tiers[0].withColumn("claim", F.lit(None).cast("string"))
        ).drop("folded_root")

    def verify(self, leaves: DataFrame) -> DataFrame:
        """Verify the leaves of a corpus copy, returning the :meth:`proofs` rows plus ``folded_root`` and ``verified``.

        ``folded_root`` is recomputed from the copy's leaf and the original siblings; a document is verified if it
        equals the root. If the copy has several leaves with the same id (including null), the matching one is used,
        falling back to the smallest. Documents missing from the copy have a null ``folded_root``, and ids found only
        in the copy get a row with null manifest columns. Neither is verified.
        """
        expected = self._tiers[0]
        actual = materialize(
            leaves.select("doc_id", F.col("leaf").alias("digest")).distinct()
        )
        min_digests = actual.groupBy("doc_id").agg(F.min("digest").alias("least"))
        matching = actual.withColumn("matching", F.col("digest"))
        claims = join_null_safe(expected, matching, ["doc_id", "digest"], "left")
        claims = join_null_safe(claims, min_digests, ["doc_id"], "left")
        entries = self._entries(
            claims.select(
                *expected.columns, F.coalesce("matching", "least").alias("claim")
            )
        )
        extra_ids = join_null_safe(
            min_digests.select("doc_id"),
            expected.select("doc_id").distinct(),
            ["doc_id"],
            "left_anti",
        )
        verified = F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))
        return entries.unionByName(extra_ids, allowMissingColumns=True).withColumn(
            "verified", verified
        )
