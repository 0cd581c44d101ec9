"""Seal a dataset in hash trees that keep few of their nodes, and prove rows from them.

Every group of rows is a binary tree over the rows' digests, and the roots of the
groups are the leaves of one more tree. Only every eighth level is stored. A proof needs
the siblings on the way up, so each aligned subtree between two stored levels is computed
anew from its up to 256 stored nodes, hands out the siblings, and is forgotten. No task
holds more than such a subtree, and a large group is spread over as many tasks as a small one
per row.

A node is the SHA-256, in lower-case hex, of the texts of its one or two children.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiranalytics.sources.storage import cut_lineage

#: One level in so many is stored.
STORED_EVERY = 8

_PATH = "array<struct<left:string,right:string>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the values as text, each with its length in bytes in front; a null is ``-``."""
    def part(column: Column) -> Column:
        text = column.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, columns)), 256)


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _levels(nodes: list[str], height: int) -> list[list[str]]:
    """The nodes and the ``height`` levels above them."""
    levels = [nodes]
    for _ in range(height):
        below = levels[-1]
        levels.append([_digest("".join(below[i : i + 2])) for i in range(0, len(below), 2)])
    return levels


def _siblings(levels: list[list[str]], place: int) -> Iterator[dict[str, str]]:
    """What stands left and right of the way from a node to the top, level by level."""
    for level in levels[:-1]:
        other = place ^ 1
        digest = level[other] if other < len(level) else ""
        yield {"left": digest, "right": ""} if place & 1 else {"left": "", "right": digest}
        place >>= 1


@dataclass
class Forest:
    """Trees of digests: the stored levels from the leaves up.

    A node has its ``tree``, its ``place`` in its level, its ``digest``, and ``height``, the
    levels between it and the tree's root; leaves keep their other columns.
    """

    levels: list[DataFrame]

    def roots(self) -> DataFrame:
        """``tree``, ``digest`` and the ``level`` that stores the root."""
        found = [rows.where("height = 0").select("tree", "digest", F.lit(i).alias("level")) for i, rows in enumerate(self.levels)]
        out = found[0]
        for more in found[1:]:
            out = out.union(more)
        return out


def _placed(rows: DataFrame) -> DataFrame:
    """Replace ``group`` by ``tree``, a number in the order of groups, and add ``place`` and ``height``.

    Rows are sorted across partitions once. A row's place follows from where its
    partition's share of the group starts, so no group is ranked in one task.
    """
    rest = [c for c in rows.columns if c not in ("group", "key", "digest")]
    order = ["group", "key", "digest", *rest]
    at = F.monotonically_increasing_id()
    rows = cut_lineage(rows.repartitionByRange(*order).sortWithinPartitions(*order).select("*", at.alias("at")), "manifest-leaves")
    share = F.shiftright("at", 33)
    shares = rows.groupBy("group", share.alias("share")).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("rows"))
    group = Window.partitionBy("group")
    before = F.sum("rows").over(group.orderBy("share").rowsBetween(Window.unboundedPreceding, -1))
    size = F.sum("rows").over(group)
    shares = shares.select(
        F.col("group").alias("of_group"), "share", "first", F.coalesce(before, F.lit(0)).alias("before"),
        F.min("first").over(group).alias("tree"),
        F.when(size > 1, F.length(F.bin(size - 1))).otherwise(0).alias("height"))
    placed = rows.join(shares, (share == F.col("share")) & F.col("group").eqNullSafe(F.col("of_group")))
    return placed.select("tree", (F.col("at") - F.col("first") + F.col("before")).alias("place"), "height", "key", "digest", *rest)


def _subtree() -> Column:
    return F.shiftright("place", STORED_EVERY)


def _in_order(nodes: pa.Table) -> tuple[pa.Table, int]:
    """The stored nodes of a subtree by place, and the subtree's height."""
    nodes = nodes.sort_by("place")
    return nodes, min(nodes["height"][0].as_py(), STORED_EVERY)


def _tops(key: tuple, nodes: pa.Table) -> pa.Table:
    nodes, height = _in_order(nodes)
    top = _levels(nodes["digest"].to_pylist(), height)[-1][0]
    left = nodes["height"][0].as_py() - height
    return pa.table({"tree": [key[0].as_py()], "place": [key[1].as_py()], "height": pa.array([left], pa.int32()), "digest": [top]})


def plant(rows: DataFrame) -> Forest:
    """Build one tree per ``group`` over the ``digest`` of its rows, in the order of ``key``.

    Rows with equal keys stand in the order of their digests and other columns; a null group or key
    comes first.
    """
    levels = [cut_lineage(_placed(rows), "manifest-level")]
    height = levels[0].agg(F.max("height")).first()[0] or 0
    while height > 0:
        nodes = levels[-1].where("height > 0").groupBy("tree", _subtree().alias("above"))
        above = nodes.applyInArrow(_tops, "tree long, place long, height int, digest string")
        levels.append(cut_lineage(above, "manifest-level"))
        height -= STORED_EVERY
    return Forest(levels)


def _paths_of(nodes: pa.Table, above: pa.Table) -> Iterator[tuple[int, list]]:
    """Row number and whole path of every node of a subtree, given the path from its top."""
    levels = _levels(nodes["digest"].to_pylist(), _in_order(nodes)[1])
    upper = above["path"][0].as_py()
    for i in range(nodes.num_rows):
        yield i, [*_siblings(levels, i), *upper]


def _node_paths(nodes: pa.Table, above: pa.Table) -> pa.Table:
    nodes, _ = _in_order(nodes)
    paths = [path for _, path in _paths_of(nodes, above)]
    kind = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
    return pa.table({"tree": nodes["tree"], "place": nodes["place"], "path": pa.array(paths, kind), "root": pa.repeat(above["root"][0], len(nodes))})


def _leaf_proofs(nodes: pa.Table, above: pa.Table) -> pa.Table:
    nodes, _ = _in_order(nodes)
    proofs, folded = [], []
    claims = nodes["claimed"].to_pylist()
    for i, path in _paths_of(nodes, above):
        node = claims[i]
        for step in path:
            node = _digest(step["left"] + node + step["right"])
        proofs.append(_digest("".join(step["left"] + step["right"] for step in path)))
        folded.append(node)
    return pa.table({"key": nodes["key"], "leaf": nodes["digest"], "group_root": pa.repeat(above["root"][0], len(nodes)),
                     "proof_sha256": proofs, "folded_root": folded})


def _climb(forest: Forest, ends: DataFrame, make, schema: str) -> DataFrame:
    """Paths from the leaves of a forest to the top, where ``ends`` has the path beyond each tree's root.

    The highest stored level comes first, and each level hands its paths to the one below.
    ``make`` turns the subtrees of the lowest level into the result.
    """
    paths = None
    for i in reversed(range(len(forest.levels))):
        above = ends.where(F.col("level") == i).select("tree", F.lit(0).cast("long").alias("place"), "path", "root")
        above = above if paths is None else above.union(paths)
        nodes = forest.levels[i].groupBy("tree", _subtree())
        step = nodes.cogroup(above.groupBy("tree", "place"))
        if i == 0:
            return step.applyInArrow(make, schema)
        paths = step.applyInArrow(_node_paths, f"tree long, place long, path {_PATH}, root string")


def prove_rows(rows: DataFrame, key_type: str = "long") -> DataFrame:
    """Seal ``rows`` and check what is claimed of each against the sealed root.

    ``rows`` has ``group``, ``key``, ``digest`` and ``claimed``, the digest that a holder of the row
    presents. Returns per row ``key``, ``leaf``, ``group_root``, ``root``, ``proof_sha256`` (of the siblings
    from the leaf to the root, from left to right) and ``folded_root``, which equals ``root`` only if the
    claim is right. A group of one row has that row's digest as its root. Repeated rows are leaves of their
    own; no rows give none.
    """
    groups = plant(rows)
    roots = cut_lineage(groups.roots(), "manifest-roots")
    whole = plant(roots.select(F.lit(0).alias("group"), F.col("tree").alias("key"), "digest", "level"))
    top = whole.roots().select("tree", "level", F.array().cast(_PATH).alias("path"), F.col("digest").alias("root"))
    root = top.first()
    beyond = _climb(whole, top, _root_paths, f"tree long, level int, path {_PATH}, root string")
    proofs = _climb(groups, cut_lineage(beyond, "manifest-roots"), _leaf_proofs,
                    f"key {key_type}, leaf string, group_root string, proof_sha256 string, folded_root string")
    return proofs.withColumn("root", F.lit(root["root"] if root else None).cast("string"))


def _root_paths(nodes: pa.Table, above: pa.Table) -> pa.Table:
    """Paths of the groups' roots in the tree over them, under the groups' own numbers."""
    nodes, _ = _in_order(nodes)
    paths = _node_paths(nodes, above)["path"]
    return pa.table({"tree": nodes["key"], "level": nodes["level"].cast(pa.int32()), "path": paths, "root": nodes["digest"]})
