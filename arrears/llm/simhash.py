"""SimHash near-duplicate detection with pivot distance tables.

A document's fingerprint has 64 bits; each is the majority vote of the hashes of its word shingles. Two
fingerprints link if they differ in few bits. Equal fingerprints are merged first. Links between different
ones are found where they agree on several blocks of bits, as any two linked ones must. There, a table of
the Hamming distances from every fingerprint to fixed reference fingerprints (the pivots) discards pairs:
by the triangle inequality, two linked fingerprints differ by at most the link distance in every
coordinate. The pairs that survive are compared bit by bit. Only edges that join two groups leave a task, so
a group of near copies gives as many edges as members, not as many as pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from arrears.llm.components import connected_components
from arrears.llm.tables import documents, utf8
from arrears.session import stored

SHINGLE_WORDS = 4
MOST_BITS = 4
HASH_SEED = 42
PIVOTS = 16
#: Neighbours in sorted order that are compared in whole columns before groups are looked at one by one.
NEAR = 8


def _signed_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[shingle_words - 1 :] if len(words) > shingle_words else ends[-1:]
    first = np.concatenate(([0], ends[: len(last) - 1] + 1))
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(first.tolist(), last.tolist())), np.uint64, len(last))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The SimHash of a whole text as a signed 64-bit number; 0 without words.

    Words stand between ASCII white space, A to Z lower-cased; shingles are hashed with XXH64 as often as
    they occur. A text with fewer words than a shingle has one shingle of them all.
    """

    @F.pandas_udf("bigint")
    def simhash(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: _signed_fingerprint(t, shingle_words)).astype("int64")

    return simhash(utf8(text))


def block_masks(most_bits: int) -> list[int]:
    """Masks of which at least one covers only equal bits of any two fingerprints within ``most_bits``.

    The 64 bits are cut into ``most_bits + 3`` blocks; at least three of them are untouched.
    """
    cuts = np.linspace(0, 64, most_bits + 4).astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    masks = [sum(c) for c in combinations(blocks, 3)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def pivot_table(fingerprints: np.ndarray) -> np.ndarray:
    """Hamming distances from each fingerprint to the pivots, one row a fingerprint."""
    pivots = np.random.default_rng(7).integers(0, 1 << 64, PIVOTS, np.uint64)
    return np.bitwise_count(fingerprints[:, None] ^ pivots).astype(np.int8)


class Links:
    """Joins fingerprints that stand in a group of equal keys and differ in at most ``most_bits`` bits."""

    def __init__(self, keys: np.ndarray, fingerprints: np.ndarray, most_bits: int):
        self.keys, self.fingerprints, self.most = keys, fingerprints, most_bits
        self.table = pivot_table(fingerprints)
        self.root = np.arange(len(keys))
        self.edges: list[tuple[int, int]] = []

    def _find(self, i: int) -> int:
        while self.root[i] != i:
            i = self.root[i]
        return i

    def _join(self, left: np.ndarray, right: np.ndarray) -> None:
        """Link those of the pairs that are near; ``root`` is flat before and after."""
        apart = self.root[left] != self.root[right]
        left, right = left[apart], right[apart]
        near = (np.abs(self.table[left] - self.table[right]) <= self.most).all(axis=1)
        left, right = left[near], right[near]
        near = np.bitwise_count(self.fingerprints[left] ^ self.fingerprints[right]) <= self.most
        for i, j in zip(left[near].tolist(), right[near].tolist()):
            a, b = self._find(i), self._find(j)
            if a != b:
                self.root[max(a, b)] = min(a, b)
                self.edges.append((i, j))
        while near.any() and not np.array_equal(flat := self.root[self.root], self.root):
            self.root = flat

    def find(self) -> list[tuple[int, int]]:
        for lag in range(1, NEAR + 1):
            left = np.flatnonzero(self.keys[:-lag] == self.keys[lag:])
            if not len(left):
                return self.edges
            self._join(left, left + lag)
        # In larger groups every missing link has an end outside the group's largest component.
        starts = np.flatnonzero(np.concatenate(([True], self.keys[1:] != self.keys[:-1])))
        sizes = np.diff(np.append(starts, len(self.keys)))
        for start, size in zip(starts[sizes > NEAR + 1].tolist(), sizes[sizes > NEAR + 1].tolist()):
            roots, counts = np.unique(self.root[start : start + size], return_counts=True)
            members = np.arange(start, start + size)
            for i in members[self.root[start : start + size] != roots[counts.argmax()]].tolist():
                self._join(np.full(size, i), members)
        return self.edges


def _link_batches(most_bits: int):
    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows arrive sorted by key; a group that a batch cuts waits for its rest."""

        def edges(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
            found = np.array(Links(keys, prints.view(np.uint64), most_bits).find(), np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_pydict({"a": prints[found[:, 0]], "b": prints[found[:, 1]]})

        waiting: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            keys, prints = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            if not len(keys):
                continue
            if waiting and waiting[0][0][-1] != keys[-1] or not waiting and keys[0] != keys[-1]:
                cut = int(np.searchsorted(keys, keys[-1]))
                yield edges(*(np.concatenate([*(w[i] for w in waiting), part[:cut]]) for i, part in enumerate((keys, prints))))
                waiting, keys, prints = [], keys[cut:], prints[cut:]
            waiting.append((keys, prints))
        if waiting:
            yield edges(*(np.concatenate([w[i] for w in waiting]) for i in (0, 1)))

    return link


def linked_fingerprints(distinct: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Edges ``a, b`` that connect all of the distinct ``fingerprint`` values within ``most_bits`` of each other."""
    keys = F.explode(F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(block_masks(most_bits))]))
    keyed = distinct.select(keys.alias("key"), "fingerprint")
    return keyed.repartition("key").sortWithinPartitions("key", "fingerprint").mapInArrow(_link_batches(most_bits), "a bigint, b bigint")


def _components(prints: DataFrame, most_bits: int) -> DataFrame:
    """``fingerprint, component, first``, from rows of ``fingerprint`` and ``key``; ``first`` is the smallest key of the component."""
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("key").alias("least")))
    groups = connected_components(linked_fingerprints(distinct.select("fingerprint"), most_bits)).withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    return grouped.join(grouped.groupBy("component").agg(F.min("least").alias("first")), "component").select("fingerprint", "component", "first")


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """``id, fingerprint, component_id`` for every row: the smallest id reachable over links, its own included.

    Texts without words have fingerprint 0, which links like any other. A null id is kept and never the
    smallest, except where a group has no other; repeated rows are kept; an empty table gives an empty result.
    """
    prints = stored(docs.select(F.col(id_column).alias("id"), fingerprint(F.col(text_column), shingle_words).alias("fingerprint")))
    groups = _components(prints.withColumnRenamed("id", "key"), most_bits).select("fingerprint", F.col("first").alias("component_id"))
    return prints.join(groups, "fingerprint").select("id", "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row of ``docs`` for each group of near duplicates, with unchanged columns.

    It is the one with the smallest id (null last), then the smallest digest of the text. Ids decide nothing
    else: rows without one are searched like all others, and different texts that share one both stay.
    """
    key = F.struct(F.col(id_column).isNull().alias("unnamed"), F.col(id_column).alias("id"), F.md5(utf8(F.col(text_column))).alias("digest"))
    first = _components(docs.select(fingerprint(F.col(text_column)).alias("fingerprint"), key.alias("key")), MOST_BITS).select(F.col("first").alias("key")).distinct()
    rows = docs.select(F.struct("*").alias("doc"), key.alias("key"))
    return rows.join(first, "key", "left_semi").dropDuplicates(["key"]).select("doc.*")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document of the folder."""
    groups = near_duplicate_groups(documents(spark, folder))
    return groups.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
