"""Approximate nearest neighbours with an inverted multi-index.

Each vector is cut into two halves, and each half is quantised by a codebook of its own, so that two small
codebooks make a fine grid of cells. A query visits the cells in the order of the summed distances to
their two centroids, drawn from a heap, until they hold enough entries. The entries found are ranked by
their exact distance. Entries are dealt to tasks by the centroid of their first half, and a query goes
there with the list of cells it visits; centroids with many entries are split over several tasks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arrears.llm.tables import read
from arrears.session import stored

#: Most vectors in the codebook fit, drawn by a hash of the id, and rounds of the fit.
SAMPLE_ROWS, FIT_ROUNDS = 20_000, 12
#: Most centroids of a half; a quarter of the sampled rows where that is less.
MOST_CENTROIDS = 256
#: Share of all entries that the visited cells of a query hold at least. Embeddings without strong
#: clusters need about a third for a recall of 0.95; clustered ones much less.
VISITED_SHARE = 0.4
#: Most entries of a centroid and most queries that meet in one task.
ENTRIES_PER_TASK, QUERIES_PER_TASK = 50_000, 5_000


def usable(vectors: DataFrame) -> DataFrame:
    """Rows of ``id, vector`` without those that are null, zero, hold a null or non-finite number, or have an uncommon length."""
    v = F.col("vector")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.filter(v.isNotNull() & F.col("id").isNotNull()).filter(finite & F.exists(v, lambda x: x != 0))
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.filter(F.size("vector") == (common["n"] if common else 0))


def fit_codebook(sample: np.ndarray, centroids: int) -> np.ndarray:
    """k-means centroids of the rows; started from rows spread over the sample."""
    book = sample[np.linspace(0, len(sample) - 1, centroids).astype(int)]
    for _ in range(FIT_ROUNDS):
        nearest = _distances(sample, book).argmin(axis=1)
        counts = np.bincount(nearest, minlength=centroids)
        sums = np.stack([np.bincount(nearest, column, centroids) for column in sample.T], axis=1)
        book = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], book)
    return book


def _distances(rows: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Squared distances, accurate enough to choose centroids."""
    return np.maximum((rows**2).sum(axis=1)[:, None] - 2 * rows @ book.T + (book**2).sum(axis=1), 0)


def cells_by_distance(first: np.ndarray, second: np.ndarray) -> Iterator[int]:
    """Cells in the order of the summed distances of their two centroids, without listing all sums."""
    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap = [(first[a[0]] + second[b[0]], 0, 0)]
    while heap:
        _, i, j = heapq.heappop(heap)
        yield int(a[i]) * len(b) + int(b[j])
        if j + 1 < len(b):
            heapq.heappush(heap, (first[a[i]] + second[b[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (first[a[i + 1]] + second[b[0]], i + 1, 0))


class MultiIndex:
    """The two codebooks and the number of entries in each cell."""

    def __init__(self, books: tuple[np.ndarray, np.ndarray]):
        self.books, self.cut = books, books[0].shape[1]
        self.counts = np.zeros(len(books[0]) * len(books[1]), np.int64)

    def halves(self, vectors: Iterable) -> tuple[np.ndarray, np.ndarray]:
        rows = np.stack([np.asarray(v, float) for v in vectors])
        return _distances(rows[:, : self.cut], self.books[0]), _distances(rows[:, self.cut :], self.books[1])

    def cell_of(self, vectors: pd.Series) -> np.ndarray:
        first, second = self.halves(vectors)
        return first.argmin(axis=1) * len(self.books[1]) + second.argmin(axis=1)

    def visited(self, vectors: pd.Series, entries: int) -> list[list[dict]]:
        """For each query, the cells to visit until they hold ``entries`` entries, by their first centroid."""
        found = []
        for first, second in zip(*self.halves(vectors)):
            cells, held = [], 0
            for cell in cells_by_distance(first, second):
                if self.counts[cell]:
                    cells.append(cell)
                    held += self.counts[cell]
                if held >= entries:
                    break
            cells = np.sort(cells)
            centroid = cells // len(self.books[1])
            parts = np.split(cells, np.flatnonzero(np.diff(centroid)) + 1)
            found.append([{"centroid": int(c[0]) // len(self.books[1]), "cells": c.tolist()} for c in parts])
        return found


def _rank(k: int):
    def rank(queries: pd.DataFrame, entries: pd.DataFrame) -> pd.DataFrame:
        """For each query, the ``k`` nearest entries of the cells it visits here, by exact distance."""
        found: list[tuple[np.ndarray, ...]] = []
        if len(queries) and len(entries):
            entries = entries.sort_values("id")
            ids, vectors = entries["id"].to_numpy(), np.stack(entries["vector"].to_numpy()).astype(float)
            first = int(entries["cell"].min())
            cells, wanted = entries["cell"].to_numpy() - first, np.zeros(int(entries["cell"].max()) - first + 1, bool)
            for query, vector, visits in zip(queries["id"], queries["vector"], queries["cells"]):
                visits = np.asarray(visits) - first
                visits = visits[(visits >= 0) & (visits < len(wanted))]
                wanted[visits] = True
                at = np.flatnonzero(wanted[cells] & (ids != query))
                wanted[visits] = False
                score = np.sqrt(((vectors[at] - np.asarray(vector, float)) ** 2).sum(axis=1))
                near = np.argsort(score, kind="stable")[:k]
                found.append((np.full(len(near), query), ids[at[near]], score[near]))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.empty(0)] * 3
        return pd.DataFrame(dict(zip(("query_id", "id", "score"), columns)))

    return rank


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, visited_share: float = VISITED_SHARE) -> DataFrame:
    """``query_id, rank, id, score``: the ``k`` nearest found rows of ``vectors`` for each row of ``queries``.

    Both have ``id`` (whole numbers) and ``vector``. The score is the Euclidean distance in double
    precision; ties go to the smaller id. A row is no neighbour of a query with its own id. Unusable
    vectors (see ``usable``) take no part on either side; fewer than ``k`` candidates are all returned; an
    empty table gives an empty result.
    """
    result = "query_id bigint, id bigint, score double"
    entries = usable(vectors)
    sample = entries.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).toPandas()
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, id bigint, score double")
    rows = np.stack(sample["vector"].to_numpy()).astype(float)
    centroids = min(MOST_CENTROIDS, max(1, len(rows) // 4))
    cut = rows.shape[1] // 2
    index = MultiIndex((fit_codebook(rows[:, :cut], centroids), fit_codebook(rows[:, cut:], centroids)))

    @F.pandas_udf("int")
    def cell_of(vector: pd.Series) -> pd.Series:
        return pd.Series(index.cell_of(vector) if len(vector) else [], dtype="int32")

    entries = stored(entries.select("id", "vector", cell_of("vector").alias("cell")))
    for cell, n in entries.groupBy("cell").count().collect():  # at most MOST_CENTROIDS ** 2 rows
        index.counts[cell] = n
    wanted = max(k + 1, int(index.counts.sum() * visited_share))

    @F.pandas_udf("array<struct<centroid:int,cells:array<int>>>")
    def visited(vector: pd.Series) -> pd.Series:
        return pd.Series(index.visited(vector, wanted) if len(vector) else [], dtype=object)

    asked = usable(queries).filter(F.size("vector") == rows.shape[1])
    asked = stored(asked.select("id", "vector", F.explode(visited("vector")).alias("visit")).select("id", "vector", "visit.*"))
    held = index.counts.reshape(centroids, centroids).sum(axis=1)
    slices = F.element_at(F.array(*[F.lit(max(1, -(-int(n) // ENTRIES_PER_TASK))) for n in held]), F.col("centroid") + 1)
    most_asked = asked.groupBy("centroid").count().agg(F.max("count")).first()[0] or 1
    parts = -(-most_asked // QUERIES_PER_TASK)
    entries = entries.withColumn("centroid", F.floor(F.col("cell") / centroids).cast("int"))
    entries = entries.withColumn("slice", F.pmod(F.xxhash64("id"), slices).cast("int")).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    asked = asked.withColumn("slice", F.explode(F.sequence(F.lit(0), slices - 1))).withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))
    key = ["centroid", "slice", "part"]
    found = asked.groupBy(*key).cogroup(entries.groupBy(*key)).applyInPandas(_rank(k), result)
    order = Window.partitionBy("query_id").orderBy("score", "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def embedding_neighbours(spark: SparkSession, folder: str, every: int = 100) -> DataFrame:
    """The 10 nearest embeddings of every embedding whose id is divisible by ``every``."""
    vectors = read(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest_neighbours(vectors, vectors.filter(F.col("id") % every == 0)).withColumnRenamed("id", "vec_id")
