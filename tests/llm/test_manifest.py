"""Proofs of rows against a tree hashed in plain Python, for hot, small and lone trees and repeated rows."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from arrears.llm import manifest

ROWS = "name string, key bigint, text string"


def _digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _levels(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_digest(*levels[-1][i : i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def _row(key: int | None, text: str | None) -> str:
    return _digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (key, text)])


def _leaves(rows):
    return rows.select(manifest.tree_key(F.col("name")).alias("tree"), "key", manifest.row_digest(F.col("key"), F.col("text")).alias("digest"), F.lit("x").alias("path_note"))


def test_proofs_match_a_plain_tree(spark):
    names = ["hot"] * 700 + [None] * 9 + [""] + ["é", "z"] * 8 + ["one more"]
    rows = [(name, i * 7919 % 1009, f"téxt {i}" if i % 5 else None) for i, name in enumerate(names)]
    rows += [("hot", 5000, "copy")] * 20 + [("hot", None, "no key"), ("z", None, None)]
    found = manifest.proofs(_leaves(spark.createDataFrame(rows, ROWS).repartition(5)))
    found = found.select("tree", "key", "digest", "subroot", "root", manifest.siblings_digest(F.col("path")).alias("siblings"), manifest.folded(F.col("digest"), F.col("path")).alias("folded"))

    trees = {}
    for name in sorted({r[0] for r in rows}, key=lambda n: (n is not None, (n or "").encode())):
        own = sorted((key is not None, key or 0, _row(key, text)) for n, key, text in rows if n == name)
        trees[name] = _levels([leaf for _, _, leaf in own])
    top = _levels([levels[-1][0] for levels in trees.values()])
    want = []
    for number, (name, levels) in enumerate(trees.items()):
        for place, leaf in enumerate(levels[0]):
            siblings = []
            for tree, at in ((levels, place), (top, number)):
                for nodes in tree[:-1]:
                    siblings += [n for i, n in enumerate(nodes) if i // 8 == at // 8 and i != at]
                    at //= 8
            want.append((leaf, levels[-1][0], _digest(*siblings)))
    got = found.collect()
    assert sorted((r.digest, r.subroot, r.siblings) for r in got) == sorted(want)
    assert {r.root for r in got} == {r.folded for r in got} == {top[-1][0]}


def test_a_changed_row_leads_to_another_root(spark):
    rows = spark.createDataFrame([("a", i, f"t{i}") for i in range(70)], ROWS)
    found = manifest.proofs(_leaves(rows))
    changed = manifest.folded(manifest.row_digest(F.col("key"), F.lit("other")), F.col("path"))
    assert found.filter(changed == F.col("root")).count() == 0


def test_single_requests_find_the_same_paths(spark):
    forest = manifest.grow(_leaves(spark.createDataFrame([("a", i, "t") for i in range(600)] + [("b", 1, "t")], ROWS)))
    none = F.array().cast(f"array<{manifest.SEGMENT}>")
    start = forest.roots.select("*", none.alias("way"), F.col("digest").alias("root"))
    asked = forest.leaves.filter("key in (1, 77, 599)")
    found = manifest.paths(forest, asked, start).select("tree", "key", (manifest.folded(F.col("digest"), F.col("path")) == F.col("root")).alias("ok")).collect()
    assert sorted((r.tree, r.key, r.ok) for r in found) == [("=a", 1, True), ("=a", 77, True), ("=a", 599, True), ("=b", 1, True)]


def test_lone_and_missing_rows(spark):
    lone = spark.createDataFrame([("a", 1, "t")], ROWS)
    found = manifest.proofs(_leaves(lone)).first()
    assert found.root == found.subroot == found.digest and found.path == []
    assert manifest.proofs(_leaves(lone.limit(0))).count() == 0
