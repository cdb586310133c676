"""A hash tree over all rows of a table, and proofs that single rows belong to it.

Rows are leaves.  Each group of rows has a tree of its own, whose leaves stand in
the order of their ids; the groups' roots are the leaves of one more tree, whose root
stands for the table.  A parent hashes up to eight children.

All proofs of a leaf partition (4096 neighbouring leaves) are made together.  The
partition first lists the nodes that it can't derive from its own leaves: the least
set that serves all of its proofs.  It fetches them in one join, derives the shared
inner nodes once, and then writes out each leaf's proof.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshift.functions.joins import broadcast_if_small
from lakeshift.functions.numbering import number_rows

from .common import store

#: Children of a node, levels that one task derives, and leaves below them.
FAN_OUT = 8
LEVELS = 4
PARTITION = FAN_OUT ** LEVELS

#: Name of the tree over all groups.  Groups' trees are called "" (no group) or "=" and the group's name,
#: which sorts them as their roots stand in that tree.
TOP = "top"


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 (hex) of a row: each value as text after its length in bytes, a missing one as ``-``."""
    def framed(column: str | Column) -> Column:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, columns)), 256)


def _joined(digests: Iterable[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def _width(size: int, level: int) -> int:
    """Nodes that a tree over ``size`` leaves has on a level."""
    return -(-size // FAN_OUT ** level)


def _run(place: int, width: int) -> range:
    """A node and its siblings."""
    first = place // FAN_OUT * FAN_OUT
    return range(first, min(first + FAN_OUT, width))


def _derived(frame: pd.DataFrame) -> pd.DataFrame:
    """The next levels above neighbouring nodes of one tree."""
    frame = frame.sort_values("place")
    tree, size, level, first = (frame[c].iloc[0] for c in ("tree", "size", "level", "place"))
    digests, rows = frame["digest"].tolist(), []
    for above in range(level + 1, level + LEVELS + 1):
        if _width(size, above - 1) == 1:
            break
        digests = [_joined(digests[i:i + FAN_OUT]) for i in range(0, len(digests), FAN_OUT)]
        first //= FAN_OUT
        rows += [(tree, size, above, first + i, digest) for i, digest in enumerate(digests)]
    return pd.DataFrame(rows, columns=["tree", "size", "level", "place", "digest"])


def build_nodes(leaves: DataFrame) -> DataFrame:
    """All nodes of all trees: ``tree, size, level, place, digest``, leaves included.

    ``leaves`` has ``tree, size, place, digest``: the tree's name and number of leaves,
    and the leaf's place in it, from 0.  Each pass derives four levels from the highest
    level so far, 4096 neighbours in a task.
    """
    nodes = leaves.select("tree", "size", F.lit(0).alias("level"), "place", "digest")
    largest, level, highest = leaves.agg(F.max("size")).first()[0] or 0, 0, nodes
    while _width(largest, level) > 1:
        above = store(
            highest.where((F.col("level") == level) & (F.col("size") > FAN_OUT ** level))
            .groupBy("tree", F.floor(F.col("place") / PARTITION))
            .applyInPandas(_derived, "tree string, size long, level int, place long, digest string"), "nodes")
        nodes, highest, level = nodes.unionByName(above), above, level + LEVELS
    return nodes


def _roots(nodes: DataFrame) -> DataFrame:
    """The one node on the highest level of each tree."""
    size, level = F.col("size"), F.col("level")
    at_top = (size <= F.pow(F.lit(FAN_OUT), level)) & ((level == 0) | (size > F.pow(F.lit(FAN_OUT), level - 1)))
    return nodes.where(at_top).select("tree", "digest")


def place_leaves(rows: DataFrame, group: str, order: str) -> DataFrame:
    """``rows`` (which have a ``digest``) with ``tree``, ``size`` and ``place``: where each row is a leaf.

    Rows of a group that share the ``order`` value stand in the order of their digests.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit(""))
    named = store(rows.withColumn("tree", tree), "leaves")
    numbered = number_rows(named, [F.col("tree"), F.col(order), F.col("digest")], name="number")
    trees = numbered.groupBy("tree").agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("size"))
    return (numbered.join(broadcast_if_small(trees), "tree")
            .withColumn("place", F.col("number") - F.col("first")).drop("number", "first"))


def missing_nodes(places: Iterable[int], size: int) -> list[tuple[int, int]]:
    """``(level, place)`` of the nodes that proofs of the leaves at ``places`` need and can't derive from these."""
    known, level, missing = set(places), 0, []
    while _width(size, level) > 1:
        width = _width(size, level)
        above = {place // FAN_OUT for place in known}
        missing += [(level, place) for run in above for place in _run(run * FAN_OUT, width) if place not in known]
        known, level = above, level + 1
    return missing


def _wanted(leaves: pd.DataFrame) -> pd.DataFrame:
    one = leaves.iloc[0]
    rows = [(one["tree"], *node) for node in missing_nodes(leaves["place"], int(one["size"]))]
    rows += [(TOP, *node) for node in missing_nodes([int(one["top_place"])], int(one["top_size"]))]
    wanted = pd.DataFrame(rows, columns=["tree", "level", "place"])
    return wanted.assign(of=one["tree"], part=int(one["place"]) // PARTITION)


class _Paths:
    """Siblings on the way from known leaves of one tree to its root."""

    def __init__(self, leaves: dict[int, str], size: int, fetched: dict[tuple[int, int], str]) -> None:
        self._sides: list[dict[int, tuple[str, str]]] = []
        known, level = leaves, 0
        while _width(size, level) > 1:
            width, sides, above = _width(size, level), {}, {}
            for run in {place // FAN_OUT for place in known}:
                places = _run(run * FAN_OUT, width)
                digests = [known[p] if p in known else fetched[level, p] for p in places]
                above[run] = _joined(digests)
                for i, place in enumerate(places):
                    if place in known:
                        sides[place] = "".join(digests[:i]), "".join(digests[i + 1:])
            self._sides.append(sides)
            known, level = above, level + 1
        self.root = known[0]

    def siblings(self, place: int) -> list[tuple[str, str]]:
        """The siblings to the left and to the right, level by level."""
        return [sides[place // FAN_OUT ** level] for level, sides in enumerate(self._sides)]


def _proven(leaves: pd.DataFrame, fetched: pd.DataFrame) -> pd.DataFrame:
    size, top_size, top_place = (int(leaves[c].iloc[0]) for c in ("size", "top_size", "top_place"))
    own, top = ({(row.level, row.place): row.digest for row in part.itertuples()}
                for part in (fetched[fetched["tree"] != TOP], fetched[fetched["tree"] == TOP]))
    paths = _Paths(dict(zip(leaves["place"], leaves["digest"])), size, own)
    above = _Paths({top_place: paths.root}, top_size, top)
    beyond, proofs, folded = above.siblings(top_place), [], []
    for place, digest in zip(leaves["place"], leaves["claimed"]):
        steps = paths.siblings(place) + beyond
        proofs.append("".join(left + right for left, right in steps))
        for left, right in steps:
            digest = _joined((left, digest, right))
        folded.append(digest)
    return leaves.drop(columns=["top_place", "top_size"]).assign(
        subroot=paths.root, root=above.root, proof=proofs, folded_root=folded)


def prove_rows(rows: DataFrame, group: str, order: str) -> DataFrame:
    """Proof of each row, and the table's root as the row's claimed digest leads to it.

    ``rows`` has the ``group`` and ``order`` columns, ``digest`` (see :func:`row_digest`) and
    ``claimed``, the digest of the row as someone holds it now.  These columns come back with

    * ``tree, size, place``: where the row is a leaf, among how many;
    * ``subroot, root``: the roots of its group and of the table;
    * ``proof``: the digests of all siblings up to the root, from left to right on each level;
    * ``folded_root``: the root computed from ``claimed`` and the proof.  It equals ``root``
      exactly when the row is what it was.

    Groups stand in the byte order of their names, rows without a group first.  Repeated rows
    are leaves of their own.  An empty table gives no rows.
    """
    leaves = place_leaves(rows.select(group, order, "digest", "claimed"), group, order)
    nodes = build_nodes(leaves)
    trees = number_rows(_roots(nodes), [F.col("tree")], name="number")
    top = trees.select(F.lit(TOP).alias("tree"), F.lit(trees.count()).cast("long").alias("size"),
                       (F.col("number") - 1).alias("place"), "digest", F.col("tree").alias("of"))
    places = broadcast_if_small(top.select(F.col("of").alias("tree"), F.col("place").alias("top_place"),
                                           F.col("size").alias("top_size")))
    leaves = leaves.join(places, "tree").withColumn("part", F.floor(F.col("place") / PARTITION))
    every = nodes.unionByName(build_nodes(top)).select("tree", "level", "place", "digest")
    wanted = leaves.select("tree", "part", "size", "place", "top_place", "top_size").groupBy("tree", "part").applyInPandas(
        _wanted, "tree string, level int, place long, of string, part long")
    fetched = wanted.join(every, ["tree", "level", "place"])
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in leaves.drop("top_place", "top_size").schema)
    return (leaves.groupBy("tree", "part").cogroup(fetched.groupBy("of", "part"))
            .applyInPandas(_proven, kinds + ", subroot string, root string, proof string, folded_root string")
            .drop("part"))
