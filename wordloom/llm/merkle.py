"""A Merkle tree over the rows of a dataset, with a proof for every row.

The rows of one group, such as a language, are the leaves of a tree; every run of
neighbouring nodes is hashed to their parent until one node is left, the group's
subroot.  The subroots form one more tree, whose last node is the root.  A row's path
lists the nodes beside its own at every level, so whoever has the root can check the
row without any other row.

Trees are climbed a few levels at a time.  Nodes lie in blocks that no run crosses;
within a block, lag and lead columns at fixed offsets supply the nodes beside a row's
own, and the first child of a run hashes the parent.  So no task ever holds more than
one block of a group, however large the group is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.llm.lineage import cut, shared_folder
from wordloom.operators.joins import with_known_size
from wordloom.operators.ranking import global_row_number

#: Children of a node.
FANOUT = 8
#: Levels climbed over one window, and the leaves below that many levels.
LEVELS = 4
BLOCK = FANOUT**LEVELS

_NO_PATH = "array<struct<left:string,right:string>>"


def digest(*parts: Column) -> Column:
    """SHA-256 of the parts one after another, in small hexadecimal letters."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*fields: Column) -> Column:
    """The leaf of a row: every field with its length in bytes, or ``-`` for a null."""
    def framed(field: Column) -> Column:
        text = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return digest(*map(framed, fields))


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its path."""
    return F.aggregate(path, leaf, lambda node, beside: digest(beside["left"], node, beside["right"]))


def _climb(nodes: DataFrame, levels: int) -> DataFrame:
    """``nodes`` with ``block``, their ``path`` within it and, in its first row, its ``top``.

    ``nodes`` has ``tree``, the place ``at`` in its level, the level's size ``n`` and ``node``.
    Trees with fewer ``levels`` end in their last node.
    """
    block = Window.partitionBy("tree", "block").orderBy("at")
    so_far = block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = nodes.withColumn("block", F.floor(F.col("at") / BLOCK)).withColumn("top", F.col("node"))
    at, n, own = F.col("at"), F.col("n"), F.col("top")
    for level in range(levels):
        step = FANOUT**level
        slot, many = F.floor(at / step) % FANOUT, n > step
        left = [F.when(slot >= k, F.lag("top", k * step).over(block)) for k in range(FANOUT - 1, 0, -1)]
        right = [F.when((slot + k < FANOUT) & (at + k * step < n), F.lead("top", k * step).over(block)) for k in range(1, FANOUT)]
        rows = rows.withColumns({"left": F.concat_ws("", *left), "right": F.concat_ws("", *right)})
        # only the first row below a node carries it; the rows after it take its neighbours over
        beside = F.when(many & (at % step == 0), F.struct("left", "right"))
        parent = F.when(at % (step * FANOUT) == 0, F.when(many, digest(own, F.col("right"))).otherwise(own))
        rows = rows.withColumns({f"beside{level}": F.last(beside, ignorenulls=True).over(so_far), "top": parent})
    path = F.array_compact(F.array(*(f"beside{level}" for level in range(levels))))
    return rows.withColumn("path", path).drop("left", "right", *(f"beside{level}" for level in range(levels)))


def _grow(nodes: DataFrame, largest: int, crown: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``nodes`` with the whole ``path``, ``subroot`` and ``root``.

    ``largest`` is the size of the largest tree.  ``crown`` takes the last node of every
    tree and adds what lies above it.
    """
    levels = next((k for k in range(1, LEVELS) if FANOUT**k >= largest), LEVELS)
    rows = _climb(nodes, levels)
    heads = cut(rows.where(F.col("at") % BLOCK == 0).select(
        "tree", F.col("block").alias("at"), F.ceil(F.col("n") / BLOCK).alias("n"), F.col("top").alias("node")))
    above = crown(heads) if largest <= BLOCK else _grow(heads, -(-largest // BLOCK), crown)
    above = above.select("tree", F.col("at").alias("block"), F.col("path").alias("above"), "subroot", "root")
    return rows.join(above, ["tree", "block"]).withColumn("path", F.concat("path", "above")).drop("above", "block", "top")


def _root(last: DataFrame) -> DataFrame:
    return last.select("tree", "at", F.array().cast(_NO_PATH).alias("path"), F.lit(None).cast("string").alias("subroot"), F.col("node").alias("root"))


def _join_trees(subroots: DataFrame) -> DataFrame:
    """What lies above every subroot: they are the leaves of one more tree."""
    numbered = global_row_number(subroots.select(F.col("tree").alias("name"), "node"), [F.asc("name")], "place")
    count = subroots.count()
    leaves = numbered.select("name", F.lit("").alias("tree"), (F.col("place") - 1).alias("at"), F.lit(count).cast("long").alias("n"), "node")
    return _grow(leaves, count, _root).select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("at"), "path", F.col("node").alias("subroot"), "root")


def merkle_paths(rows: DataFrame, group: Column, order: str, leaf: str = "leaf") -> DataFrame:
    """``rows`` with the ``subroot`` of their group, the ``root``, and the ``path`` between leaf and root.

    Groups are ordered by their value as text, null first.  Within a group, leaves are
    ordered by ``order`` (null first), then by themselves, so repeated rows give the same
    root in any order.  Each level of the path has the digests to the ``left`` and
    ``right`` of the node.  An empty table has no root and gives no rows.
    """
    shared_folder(rows.sparkSession)
    kept = [F.col(f"`{name}`").alias(f"field{k}") for k, name in enumerate(rows.columns)]
    named = rows.select(F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit("-")).alias("tree"), F.col(order).alias("order"), F.col(leaf).alias("node"), *kept)
    numbered = global_row_number(named, [F.asc("tree"), F.asc("order"), F.asc("node")], "place")
    trees = with_known_size(numbered.groupBy("tree").agg(F.count("*").alias("n"), F.min("place").alias("first")))
    largest = trees.agg(F.max("n")).first()[0] or 1
    nodes = numbered.join(trees, "tree").withColumn("at", F.col("place") - F.col("first")).drop("place", "first", "order")
    found = _grow(nodes, largest, _join_trees)
    return found.select(*(F.col(f"field{k}").alias(name) for k, name in enumerate(rows.columns)), "subroot", "root", "path")
