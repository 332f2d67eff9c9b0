"""A Merkle manifest of a dataset: one digest for all rows, and for each row a short proof that it belongs to it.

Rows are leaves of one tree per part of the dataset, such as a language, in a fixed order. Eight neighbours are hashed into a node
until one is left, and the parts' roots likewise. Only every third level is stored. A proof needs the levels
between too: each aligned subtree of 512 nodes builds them again from its stored nodes, hands every node its
siblings, and forgets them. So no task ever holds more than one such subtree, whatever the size of a part.

A digest is the lower-case hexadecimal SHA-256 of its inputs, put together as text.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftload.session import written

# Nodes hashed into one, levels from one stored level to the next, and nodes of a subtree between them.
ARITY = 8
STRIDE = 3
SUBTREE = ARITY**STRIDE


def digest(*texts: Column) -> Column:
    return F.sha2(F.concat(*texts).cast("binary"), 256)


def row_digest(*values: Column) -> Column:
    """The digest of a row's values. Each is written with its length, so that no two rows read alike; a null is ``-``."""
    texts = [v.cast("string") for v in values]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed a single time however often it is used."""
    return F.transform(F.array(value), use)[0]


def _levels(nodes: Column) -> Column:
    """A subtree's levels from its lowest up to its top."""

    def above(level: Column) -> Column:
        runs = F.sequence(F.lit(0), F.floor((F.size(level) - 1) / ARITY).cast("int"))
        return F.transform(runs, lambda i: digest(F.array_join(F.slice(level, i * ARITY + 1, F.lit(ARITY)), "")))

    return F.aggregate(F.sequence(F.lit(1), F.lit(STRIDE)), F.array(nodes), lambda levels, _: F.concat(levels, F.array(_once(F.element_at(levels, -1), above))))


def _height(size: Column) -> Column:
    """Levels that a subtree adds: fewer than usual if its whole tree is small."""
    return sum((F.when(size > ARITY**i, 1).otherwise(0) for i in range(1, STRIDE)), F.when(size > 1, 1).otherwise(0))


def _siblings(levels: Column, height: Column, at: Column) -> Column:
    """For each level from the node at ``at`` upwards, the siblings before and after, as text to be hashed."""

    def of_level(level: Column, up: Column) -> Column:
        place = F.call_function("shiftright", at, up * int(math.log2(ARITY)))
        own = place % ARITY
        return F.struct(
            F.array_join(F.slice(level, place - own + 1, own), "").alias("before"), F.array_join(F.slice(level, place + 2, ARITY - 1 - own), "").alias("after")
        )

    return F.transform(F.slice(levels, F.lit(1), height), of_level)


def _in_order(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves`` with their ``position`` within their ``tree`` and its ``size``, written.

    Rows are sorted in ranges that split a tree of any size. Counts per range then give the positions.
    """
    named = written(leaves.withColumn("_row", F.monotonically_increasing_id()), "manifest-leaves")
    keys = ["tree", *order, "digest", "_row"]
    ranged = written(named.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_at", F.monotonically_increasing_id()), "manifest-ranges")
    part = F.shiftright("_at", 33)
    counts = ranged.groupBy("tree", part.alias("_part")).agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    tree = Window.partitionBy("tree")
    before = F.sum("_n").over(tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select("tree", "_part", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_n").over(tree).alias("size"))
    return ranged.withColumn("_part", part).join(starts, ["tree", "_part"]).withColumn("position", F.col("_at") + F.col("_shift")).drop("_part", "_shift", "_at", "_row", *order)


def _subtrees(level: DataFrame, carried: list[str]) -> DataFrame:
    """One row per subtree: its ``nodes`` in order, at most 512."""
    return level.groupBy("tree", F.floor(F.col("position") / SUBTREE).alias("position"), "size").agg(
        F.array_sort(F.collect_list(F.struct(F.col("position").alias("at"), "digest", *carried))).alias("nodes")
    )


@dataclass
class Trees:
    """The stored levels of some trees, leaves first: ``(tree, size, position, digest)``, with the leaves' own columns. The last has each tree's root."""

    levels: list[DataFrame]
    carried: list[str]

    def roots(self) -> DataFrame:
        return self.levels[-1].select("tree", "digest")

    def proofs(self, above: DataFrame) -> DataFrame:
        """Every leaf with its ``siblings`` up to the end of those that ``above`` (``tree``, ``siblings`` and more) has for the roots."""
        more = [c for c in above.columns if c not in ("tree", "siblings")]
        found = above.withColumn("position", F.lit(0).cast("bigint"))
        for level in self.levels[-2:0:-1]:
            found = _proven(level, found, [], more).drop("digest")
        return _proven(self.levels[0], found, self.carried, more)


def _proven(level: DataFrame, found: DataFrame, carried: list[str], more: list[str]) -> DataFrame:
    """The nodes of a stored level with their siblings, from those that ``found`` has for the stored level above."""

    def placed(levels: Column) -> Column:
        return F.transform(
            F.col("nodes"),
            lambda node, at: F.struct(
                node["at"].alias("position"), node["digest"].alias("digest"), *(node[c].alias(c) for c in carried),
                F.concat(_siblings(levels, _height(F.col("size")), at), F.col("siblings")).alias("siblings"),
            ),
        )

    nodes = F.explode(_once(_levels(F.col("nodes.digest")), placed)).alias("_node")
    return _subtrees(level, carried).join(found, ["tree", "position"]).select("tree", *more, nodes).select("tree", *more, "_node.*")


def grow(leaves: DataFrame, order: list[str]) -> Trees:
    """Trees over ``leaves`` (``tree``, ``digest``, the columns of ``order`` and others, which stay with their leaf).

    Leaves with equal order are put in the order of their digests, so the roots don't depend on how rows are stored.
    """
    carried = [c for c in leaves.columns if c not in ("tree", "digest", *order)]
    levels = [_in_order(leaves, order)]
    largest = levels[0].agg(F.max("size")).first()[0] or 0
    while True:
        top = F.element_at(_levels(F.col("nodes.digest")), _height(F.col("size")) + 1)[0]
        levels.append(written(_subtrees(levels[-1], []).select("tree", F.ceil(F.col("size") / SUBTREE).alias("size"), "position", top.alias("digest")), "manifest-level"))
        largest = math.ceil(largest / SUBTREE)
        if largest <= 1:
            return Trees(levels, carried)


def prove(rows: DataFrame, part: str, order: str, digest_column: str = "digest") -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``siblings``: for each level up to the root, the digests before and after the row's own.

    There is a tree for each value of ``part``, with its rows in ascending ``order``, and one over their roots in the order of ``part``;
    nulls come first and are a part of their own. Rows alike in every way each have a proof. No rows give none.
    """
    names = {c: f"c{i}" for i, c in enumerate(rows.columns)}
    tree = F.coalesce(F.concat(F.lit("1"), F.col(part).cast("string")), F.lit("0"))
    leaves = rows.select(tree.alias("tree"), F.col(digest_column).alias("digest"), F.col(order).alias("order"), *(F.col(c).alias(n) for c, n in names.items()))
    trees = grow(leaves, ["order"])
    top = grow(trees.roots().select(F.lit("").alias("tree"), "digest", F.col("tree").alias("order"), F.col("tree").alias("name")), ["order"])
    end = top.roots().select("tree", F.col("digest").alias("root"), F.array().cast("array<struct<before:string,after:string>>").alias("siblings"))
    subroots = top.proofs(end).select(F.col("name").alias("tree"), F.col("digest").alias("subroot"), "root", "siblings")
    return trees.proofs(subroots).select(*(F.col(n).alias(c) for c, n in names.items()), "subroot", "root", "siblings")


def fold(leaf: Column, siblings: Column) -> Column:
    """The root that follows from a row's digest and its siblings. The row belongs to the dataset if it is the dataset's root."""
    return F.aggregate(siblings, leaf, lambda node, level: digest(level["before"], node, level["after"]))


def proof_digest(siblings: Column) -> Column:
    """One digest for a whole proof, to compare proofs without keeping them."""
    return digest(F.array_join(F.transform(siblings, lambda level: F.concat(level["before"], level["after"])), ""))
