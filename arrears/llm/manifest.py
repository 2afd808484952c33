"""A Merkle manifest of a dataset: a proof for every row that it belongs to the dataset as published.

Rows are leaves, grouped into trees (for example one for each language) that are ordered by a key. Every
eight consecutive nodes are hashed into the node above them, and the roots of the trees form one more tree,
whose root stands for the whole dataset. The manifest is a content-addressed graph: each level maps a
digest to the digests below it.

A proof is found by descent. Requests for leaves enter at the root and follow the digits, in base eight,
of their rank; each step looks a digest up and collects the children that were not chosen. The segments
collected, in reverse, are what it takes to recompute the root from the leaf. Requests with a common way
down share it, so the upper levels carry few rows however many leaves are asked for.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrears.session import stored

FANOUT = 8
SEGMENT = "struct<before:string,after:string>"


class Forest(NamedTuple):
    """``leaves`` with their ``tree``, ``place`` and ``digest``; ``levels`` map a digest to its ``children``; ``roots`` hold
    the ``digest`` and the number of ``levels`` of each tree."""

    leaves: DataFrame
    levels: list[DataFrame]
    roots: DataFrame


def digest(*parts: Column) -> Column:
    """SHA-256 of the parts one behind the other, in lower-case hexadecimal."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*columns: Column) -> Column:
    """The digest of a row: each value as its UTF-8 length, a colon and the value, or ``-`` where it is null."""
    texts = [c.cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def tree_key(name: Column) -> Column:
    """A text that orders trees by name, bytewise, with a null name first and apart from an empty one."""
    return F.coalesce(F.concat(F.lit("="), name.cast("string")), F.lit(""))


def _ranked(leaves: DataFrame) -> DataFrame:
    """``leaves`` (``tree``, ``key``, ``digest`` and more) with ``place`` in the tree, from 0, and ``n``, the tree's leaves.

    The rows are sorted once over all tasks, so a tree may fill many of them. Counts of each tree in each
    task then give the places. Null keys come first, ties go by digest.
    """
    rows = leaves.withColumn("tie", F.monotonically_increasing_id()).orderBy("tree", "key", "digest", "tie").drop("tie")
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id())).withColumn("task", F.shiftright("row", 33))
    in_tree = Window.partitionBy("tree").orderBy("task")
    counts = rows.groupBy("tree", "task").agg(F.count("*").alias("own"), F.min("row").alias("first"))
    counts = counts.withColumns({"until": F.sum("own").over(in_tree), "n": F.sum("own").over(in_tree.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))})
    place = F.col("until") - F.col("own") + F.col("row") - F.col("first")
    return rows.join(counts, ["tree", "task"]).withColumn("place", place).drop("task", "row", "own", "first", "until")


def grow(leaves: DataFrame) -> Forest:
    """Trees over ``leaves``: ``tree`` and ``key`` order them, ``digest`` stands for each; other columns stay with the leaves.

    An empty table gives a forest without trees. Rows that are equal altogether are leaves of their own.
    """
    leaves = stored(_ranked(leaves))
    nodes, levels = leaves.select("tree", "place", "n", "digest"), []
    most = leaves.agg(F.max("n")).first()[0] or 0
    roots = nodes.filter("n = 1").select("tree", "digest", F.lit(0).alias("levels"))
    while most > 1:
        child = F.struct("place", "digest")
        runs = nodes.filter("n > 1").groupBy("tree", F.expr(f"place div {FANOUT}").alias("place"))
        level = runs.agg(F.ceil(F.max("n") / FANOUT).alias("n"), F.transform(F.array_sort(F.collect_list(child)), lambda c: c["digest"]).alias("children"))
        nodes = stored(level.withColumn("digest", digest(F.array_join("children", ""))))
        levels.append(nodes)
        roots = roots.union(nodes.filter("n = 1").select("tree", "digest", F.lit(len(levels))))
        most = -(-most // FANOUT)
    return Forest(leaves, levels, roots)


def _segment(children: Column, chosen: Column) -> Column:
    """The children to the left and to the right of the chosen one (from 0)."""
    before, after = F.slice(children, F.lit(1), chosen), F.slice(children, chosen + 2, F.lit(FANOUT))
    return F.struct(F.array_join(before, "").alias("before"), F.array_join(after, "").alias("after"))


def paths(forest: Forest, requests: DataFrame, starts: DataFrame) -> DataFrame:
    """``requests`` (``tree``, ``place`` and more) with the ``path`` from the leaf up: the siblings on every level.

    ``starts`` has one row for each tree: its root's ``digest``, its ``levels``, the ``way`` that leads there
    from above (segments, from the top) and any columns to pass on.
    """
    passed = [c for c in starts.columns if c not in ("tree", "digest", "levels", "way")]
    above = lambda place: F.expr(f"{place} div {FANOUT}")
    wanted = [requests.select("tree", above("place").alias("place")).distinct()]
    for _ in forest.levels[1:]:
        wanted[-1] = stored(wanted[-1])
        wanted.append(wanted[-1].select("tree", above("place").alias("place")).distinct())
    state = starts.withColumn("place", F.lit(0).cast("long"))
    for number in range(len(forest.levels), 0, -1):
        # Equal subtrees have one digest and one entry.
        entries = forest.levels[number - 1].groupBy("digest").agg(F.first("children").alias("children"))
        waiting, reached = state.filter(F.col("levels") < number), state.filter(F.col("levels") >= number)
        opened = reached.join(entries, "digest")
        if number == 1:
            state = opened.unionByName(waiting.withColumn("children", F.lit(None).cast("array<string>")))
            break
        chosen = F.pmod(F.col("next"), F.lit(FANOUT)).cast("int")
        steps = wanted[number - 2].select("tree", F.col("place").alias("next"), above("place").alias("place"))
        moved = opened.join(steps, ["tree", "place"]).select(
            "tree", F.element_at("children", chosen + 1).alias("digest"), "levels", F.concat("way", F.array(_segment(F.col("children"), chosen))).alias("way"), *passed, F.col("next").alias("place")
        )
        state = stored(moved.unionByName(waiting))
    if not forest.levels:
        state = state.withColumn("children", F.lit(None).cast("array<string>"))
    last = _segment(F.col("children"), F.pmod(F.col("place"), F.lit(FANOUT)).cast("int"))
    own = F.when(F.col("children").isNull(), F.array().cast(f"array<{SEGMENT}>")).otherwise(F.array(last))
    ends = state.select("tree", F.col("place").alias("run"), "children", "way", *passed)
    found = requests.withColumn("run", above("place")).join(ends, ["tree", "run"])
    return found.withColumn("path", F.concat(own, F.reverse("way"))).drop("run", "children", "way")


def proofs(leaves: DataFrame) -> DataFrame:
    """Every leaf (see ``grow``) with the ``subroot`` of its tree, the ``root`` of all, and its ``path`` (see ``paths``)."""
    trees = grow(leaves)
    top = grow(trees.roots.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest", "levels"))
    start = top.roots.select("tree", "digest", "levels", F.array().cast(f"array<{SEGMENT}>").alias("way"), F.col("digest").alias("root"))
    subroots = paths(top, top.leaves.select("tree", "place", F.col("key").alias("name"), F.col("digest").alias("subroot"), F.col("levels").alias("own_levels")), start)
    starts = stored(subroots.select(F.col("name").alias("tree"), F.col("subroot").alias("digest"), F.col("own_levels").alias("levels"), F.reverse("path").alias("way"), "subroot", "root"))
    return paths(trees, trees.leaves, starts)


def siblings_digest(path: Column) -> Column:
    """One digest of all siblings on a path, from the leaf's to the root's, left to right."""
    return digest(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""))


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its path; it equals the dataset's root if the leaf is unchanged."""
    return F.aggregate(path, leaf, lambda below, s: digest(s["before"], below, s["after"]))
