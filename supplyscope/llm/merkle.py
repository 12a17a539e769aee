"""Merkle trees over a table's rows, so that any change of a row can be proved.

Rows are leaves, numbered within their tree. Runs of neighbouring nodes are grouped
and build several levels at once; the tops of the runs are the nodes of the next
round, until each tree has one node left. Going back down, a run hands the path of
its top to its members, so each row ends up with the siblings that lead from it to
the root. Only tops travel with a path, never the rows, so what is written and sent
grows with the rows and not with the height of the trees.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplyscope.session import materialize

#: Levels of a tree that a run of nodes builds at once.
RUN_LEVELS = 8


def row_digest(values: list[Column]) -> Column:
    """SHA-256 of a row's values, each written as its length in bytes, a colon and its text, or as ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def numbered(leaves: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """``leaves`` with ``node``, the place within its tree from 0, and ``nodes``, the tree's size.

    Rows are sorted in ranges, so a tree of any size is spread over many tasks.
    """
    ranged = leaves.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
    ranged = materialize(ranged.select("*", F.spark_partition_id().alias("_range"), F.monotonically_increasing_id().alias("_at")), "tree_leaves")
    parts = ranged.groupBy(tree, "_range").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    same_tree = Window.partitionBy(tree)  # one row per range
    parts = parts.select(
        F.col(tree).alias("_tree"), F.col("_range").alias("_part"), "_first",
        (F.sum("_n").over(same_tree.orderBy("_range")) - F.col("_n")).alias("_before"), F.sum("_n").over(same_tree).alias("nodes"),
    )
    parts = materialize(parts, "tree_ranges")  # few rows, and known to be few
    placed = ranged.join(parts, (F.col(tree) == F.col("_tree")) & (F.col("_range") == F.col("_part")))
    return placed.withColumn("node", F.col("_at") - F.col("_first") + F.col("_before")).drop("_tree", "_part", "_range", "_at", "_first", "_before")


def _runs(nodes: DataFrame) -> DataFrame:
    """Runs of neighbouring ``nodes``: tree, run, nodes, their rows in order and the digests of each level up to the top."""
    members = F.array_sort(F.collect_list(F.struct("node", "digest", "row")), lambda a, b: (a["node"] - b["node"]).cast("int"))
    runs = nodes.groupBy("tree", F.shiftright("node", RUN_LEVELS).alias("run"), "nodes").agg(members.alias("members"))

    def with_parents(levels: Column, _: Column) -> Column:
        below = F.element_at(levels, -1)
        last = F.floor((F.size(below) - 1) / 2).cast("int")
        parents = F.transform(
            F.sequence(F.lit(0), last), lambda i: F.sha2(F.concat(F.get(below, i * 2), F.coalesce(F.get(below, i * 2 + 1), F.lit(""))), 256)
        )
        return F.concat(levels, F.array(parents))

    # A level of the tree has a parent level if it has more than one node.
    steps = F.filter(F.array(*(F.lit(1 << k) for k in range(RUN_LEVELS))), lambda width: width < F.col("nodes"))
    levels = F.aggregate(steps, F.array(F.transform("members", lambda m: m["digest"])), with_parents)
    return runs.select("tree", "run", "nodes", F.transform("members", lambda m: m["row"]).alias("rows"), levels.alias("levels"))


def climb(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The runs of all rounds, lowest first, and the roots (tree and digest).

    ``leaves`` has tree, node, nodes, digest and row, numbered as by
    :func:`numbered`. A parent's digest is that of its children's, written one
    after another; a last child without a sibling has a parent of its own. A
    single leaf is its tree's root.
    """
    rounds: list[DataFrame] = []
    level = leaves.select("tree", "node", "nodes", "digest", "row")
    while not rounds or (level.agg(F.max("nodes")).first()[0] or 1) > 1:
        runs = materialize(_runs(level), "tree_runs")
        rounds.append(runs)
        level = runs.select(
            "tree", F.col("run").alias("node"), F.shiftright(F.col("nodes") + ((1 << RUN_LEVELS) - 1), RUN_LEVELS).alias("nodes"),
            F.get(F.element_at("levels", -1), F.lit(0)).alias("digest"), F.struct(F.col("run").alias("node")).alias("row"),
        )
    return rounds, level.select("tree", "digest")


def descend(rounds: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Per leaf its row, digest and path, with the other columns that ``tops`` has for its tree.

    ``tops`` has tree and path, the siblings above the tree's root. A path lists
    the siblings upwards; each is ``L`` or ``R`` (its side) and its digest, or
    empty where a node has none.
    """
    known = [c for c in tops.columns if c not in ("tree", "path")]

    def siblings(i: Column) -> Column:
        def step(level: Column, k: Column) -> Column:
            place = F.call_function("shiftright", i, k)
            side = F.when(place % 2 == 0, "R").otherwise("L")
            return F.coalesce(F.concat(side, F.get(level, place.bitwiseXOR(F.lit(1)))), F.lit(""))

        return F.transform(F.slice("levels", 1, F.size("levels") - 1), step)

    above = tops.withColumn("run", F.lit(0).cast("long"))
    for runs in reversed(rounds):
        members = F.transform("rows", lambda row, i: F.struct(row.alias("row"), F.get(F.get("levels", F.lit(0)), i).alias("digest"), siblings(i).alias("own")))
        found = runs.join(above, ["tree", "run"]).select("tree", "path", *known, F.inline(members))
        found = found.select("tree", *known, "row", "digest", F.concat("own", "path").alias("path"))
        if runs is not rounds[0]:
            above = materialize(found.select("tree", *known, "path", F.col("row.node").alias("run")), "tree_paths")
    return found


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest leads to along its path."""

    def parent(own: Column, step: Column) -> Column:
        other = F.substring(step, 2, 64)
        return F.sha2(F.when(step.startswith("L"), F.concat(other, own)).otherwise(F.concat(own, other)), 256)

    return F.aggregate(path, leaf, parent)


def manifest(rows: DataFrame, columns: list[str], group: str, order: str, carry: list[str] = ()) -> DataFrame:
    """Per row its ``order`` and ``carry`` columns, leaf, subroot, root and path.

    Leaves digest ``columns`` and follow ``order`` within the tree of their
    ``group`` value; the trees' roots, in byte order of the groups with null
    first, are the leaves of the tree that gives root. Rows with equal
    ``order`` follow their digests, so repeated rows each get a path. Null
    values are digested as such; an empty table gives no rows.
    """
    group_key = F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit(""))  # null sorts first
    kept = [F.col(f"`{c}`") for c in dict.fromkeys([order, *carry])]
    leaves = rows.select(
        group_key.alias("tree"), F.struct(*kept).alias("row"), F.col(f"`{order}`").alias("key"), row_digest([F.col(f"`{c}`") for c in columns]).alias("digest")
    )
    rounds, roots = climb(numbered(leaves, "tree", ["key", "digest"]))
    members = roots.select(F.lit("").alias("tree"), F.struct("tree", F.col("digest").alias("subroot")).alias("row"), F.col("tree").alias("member"), "digest")
    upper, root = climb(numbered(members, "tree", ["member"]))
    whole = root.select("tree", F.col("digest").alias("root"), F.array().cast("array<string>").alias("path"))
    tops = materialize(descend(upper, whole).select("row.*", "root", "path"), "tree_tops")
    return descend(rounds, tops).select("row.*", F.col("digest").alias("leaf"), "subroot", "root", "path")


def siblings_digest(path: Column) -> Column:
    """SHA-256 of a path's siblings, written one after another."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.substring(step, 2, 64)), ""), 256)
