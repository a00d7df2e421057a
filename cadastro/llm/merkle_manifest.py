"""A Merkle manifest of a dataset: one digest for all rows, and proofs for each of them.

Rows are leaves. Those of one tree (say, a language) are ranked, every ``2**FAN_BITS``
consecutive nodes get a parent with the digest of their digests, and the trees' roots are
the leaves of a tree above them. Each node is labelled with the interval of leaf ranks that
it covers. A node's parent is the one of the next level whose interval contains its own,
found by a join on the part of the rank that both share; and its siblings are what is left
of the parent's interval without its own.

Leaves are ranked over sorted partitions and the number of leaves before each, so that a
tree with most of the rows never has to be sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadastro.operators.lineage import cut_lineage

#: A node has up to 2**3 children.
FAN_BITS = 3
_NODE = ["tree", "size", "first", "last", "digest"]


def row_digest(columns: Sequence[str | Column]) -> Column:
    """SHA-256 of the columns' values: for each ``-`` if it is null, else its UTF-8 length, a colon and its text."""

    def value(column: str | Column) -> Column:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(value, columns)), 256)


def rank_leaves(rows: DataFrame, tree: str, order: str, digest: str) -> DataFrame:
    """The rows with their tree's number and size, and the interval ``first``, ``last`` of their own rank.

    Trees are numbered by their names, null first. Rows of a tree are ranked by ``order``,
    null first, and by their digest where they agree in it.
    """
    rows = cut_lineage(rows.withColumn("_row", F.monotonically_increasing_id()))
    keys = [tree, order, digest, "_row"]
    dealt = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("_row")
    # The id holds the number of the partition and the place in it.
    placed = cut_lineage(dealt.withColumn("_id", F.monotonically_increasing_id()))
    placed = placed.withColumn("_part", F.shiftright("_id", 33))
    parts = placed.groupBy(F.col(tree).alias("_tree"), F.col("_part").alias("_p")).agg(
        F.count("*").alias("_n"), F.min("_id").alias("_start")
    )
    whole, earlier = Window.partitionBy("_tree"), Window.partitionBy("_tree").orderBy("_p")
    parts = parts.withColumns({"size": F.sum("_n").over(whole), "_before": F.sum("_n").over(earlier) - F.col("_n")})
    names = parts.select("_tree").distinct()
    numbers = names.select(F.col("_tree").alias("_name"), (F.row_number().over(Window.orderBy("_tree")) - 1).cast("bigint").alias("tree_number"))
    parts = parts.join(numbers, F.col("_tree").eqNullSafe(F.col("_name"))).drop("_name")
    rank = F.col("_id") - F.col("_start") + F.col("_before")
    return (
        placed.join(parts, F.col(tree).eqNullSafe(F.col("_tree")) & (F.col("_part") == F.col("_p")))
        .withColumns({"first": rank, "last": rank + 1})
        .drop("_id", "_part", "_tree", "_p", "_n", "_start", "_before")
    )


def _grow(leaves: DataFrame) -> list[DataFrame]:
    """The nodes of each level, from ``leaves`` up; those above have their ``children`` in order."""
    levels = [leaves]
    most = leaves.agg(F.max("size")).first()[0] or 0
    while most > 1 << FAN_BITS * (len(levels) - 1):
        below = levels[-1].where(F.col("size") > 1 << FAN_BITS * (len(levels) - 1))
        children = F.sort_array(F.collect_list(F.struct("first", "last", "digest")))
        parents = below.groupBy("tree", "size", F.shiftright("first", FAN_BITS * len(levels)).alias("bucket")).agg(children.alias("children"))
        levels.append(
            cut_lineage(
                parents.select(
                    "tree",
                    "size",
                    F.col("children")[0]["first"].alias("first"),
                    F.element_at("children", -1)["last"].alias("last"),
                    F.sha2(F.array_join("children.digest", ""), 256).alias("digest"),
                    "children",
                )
            )
        )
    return levels


def _roots(levels: list[DataFrame]) -> DataFrame:
    """The one node of each tree that covers all of its leaves."""
    tops = (level.where((F.col("first") == 0) & (F.col("last") == F.col("size"))).select(_NODE) for level in levels)
    return reduce(DataFrame.unionAll, tops)


def _with_paths(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with ``root``, their tree's, and ``path``: the siblings to the left and right on each level.

    ``above(tree, root, path)`` has for each tree what leads on from its root.
    """
    held = None
    for level in range(len(levels) - 1, -1, -1):
        nodes = levels[level]
        is_root = F.col("size") <= 1 << FAN_BITS * level
        placed = nodes.where(is_root).join(above, "tree")
        if held is not None:
            parents = held.select(
                "tree",
                F.shiftright("first", FAN_BITS * (level + 1)).alias("bucket"),
                F.struct("first", "last", "children", "root", "path").alias("parent"),
            )
            inner = nodes.where(~is_root).withColumn("bucket", F.shiftright("first", FAN_BITS * (level + 1)))
            contained = (F.col("parent.first") <= F.col("first")) & (F.col("last") <= F.col("parent.last"))
            left = F.filter("parent.children", lambda c: c["last"] <= F.col("first"))
            right = F.filter("parent.children", lambda c: c["first"] >= F.col("last"))
            siblings = F.struct(_digests(left).alias("left"), _digests(right).alias("right"))
            path = F.concat(F.array(siblings), F.col("parent.path"))
            joined = inner.join(parents, ["tree", "bucket"]).where(contained)
            placed = placed.unionByName(joined.select(*nodes.columns, F.col("parent.root").alias("root"), path.alias("path")))
        held = placed
    return held


def _digests(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda n: n["digest"]), "")


@dataclass
class Manifest:
    """The nodes of all trees, level by level, those of the tree above them, and the digest of everything."""

    levels: list[DataFrame]
    upper: list[DataFrame]
    root: str | None

    def nodes(self) -> DataFrame:
        """``(tree, level, first, last, digest)`` of all nodes, to be stored; the tree above the others is number -1."""
        sides = [(n, level) for level, n in enumerate(self.levels)] + [(n, level) for level, n in enumerate(self.upper)]
        return reduce(DataFrame.unionAll, (n.select("tree", F.lit(level).alias("level"), "first", "last", "digest") for n, level in sides))

    def proofs(self) -> DataFrame:
        """Each row in ``held``, with its ``digest``, ``subroot``, their tree's digest, and ``path``, from which ``fold`` works out the root."""
        nothing = F.array().cast("array<struct<left: string, right: string>>")
        root = F.lit(self.root).cast("string").alias("root")
        top = self.upper[0].select("tree", root, nothing.alias("path")).limit(1)
        trees = _with_paths(self.upper, top)
        above = trees.select(F.col("first").alias("tree"), F.col("digest").alias("root"), "path")
        found = _with_paths(self.levels, above)
        return found.withColumnRenamed("root", "subroot").drop("tree", "size", "first", "last")


def build_manifest(rows: DataFrame, tree: str, order: str, digest: str = "digest") -> Manifest:
    """The manifest of ``rows``, each with its ``digest``; see ``row_digest`` for one over its columns.

    Repeated rows are leaves of their own, and a null in ``tree`` names a tree like any
    value. Each leaf keeps its row in the column ``held``. Without rows there is no root.
    """
    held = F.struct(*(F.col(c) for c in rows.columns)).alias("held")
    leaves = rows.select(held, F.col(tree).alias("_group"), F.col(order).alias("_order"), F.col(digest).alias("digest"))
    ranked = rank_leaves(leaves, "_group", "_order", "digest").drop("_group", "_order")
    levels = _grow(cut_lineage(ranked.withColumnRenamed("tree_number", "tree")))
    roots = _roots(levels)
    count = roots.count()
    rank = F.col("tree")
    upper = _grow(
        cut_lineage(
            roots.select(
                F.lit(-1).cast("bigint").alias("tree"), F.lit(count).cast("bigint").alias("size"), rank.alias("first"), (rank + 1).alias("last"), "digest"
            )
        )
    )
    root = _roots(upper).first()
    return Manifest(levels, upper, root["digest"] if root else None)


def fold(digest: Column, path: Column) -> Column:
    """The root that follows from a row's digest and its siblings."""
    return F.aggregate(path, digest, lambda d, s: F.sha2(F.concat(s["left"], d, s["right"]), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of all siblings of a path, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""), 256)
