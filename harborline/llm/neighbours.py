"""Approximate nearest neighbours from balanced posting lists.

Every vector is filed under its nearest centroid, and under a few others that are
almost as near, so that queries close to a border find it. A graph that links each
centroid to its nearest ones finds the centroids close to a vector in a few steps.
A query reads the lists whose centroids are not much farther than the nearest.
How much is measured on a sample by brute force, for the recall asked for. Long
lists are cut into blocks, so no task depends on how unevenly vectors lie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harborline.llm.vectors import matrix, usable
from harborline.llm.workers import ship
from harborline.session import work_path

#: Vectors, and queries, that one task compares at most, give or take the luck of hashing.
BLOCK = 2048


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances of all pairs of rows."""
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


class Centroids:
    """Centroids of a sample, searched through a graph of near neighbours."""

    def __init__(self, sample: np.ndarray, number: int, links: int = 16, seed: int = 1) -> None:
        rng = np.random.default_rng(seed)
        self.points = sample[rng.choice(len(sample), min(number, len(sample)), replace=False)].copy()
        for _ in range(8):
            nearest = np.concatenate([distances(sample[i:i + 1000], self.points).argmin(1)
                                      for i in range(0, len(sample), 1000)])
            size = np.bincount(nearest, minlength=len(self.points))
            total = np.zeros_like(self.points)
            np.add.at(total, nearest, sample)
            self.points = np.where(size[:, None] > 0, total / np.maximum(size, 1)[:, None], self.points)
        apart = distances(self.points, self.points)
        self.links = np.argsort(apart, axis=1, kind="stable")[:, :links + 1]
        self.entries = np.arange(0, len(self.points), max(1, len(self.points) // 32))

    def near(self, vectors: np.ndarray, number: int, beam: int = 8) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroids found and their distances, nearest first.

        Starts at a few entry points and keeps following the links of the ``beam``
        nearest centroids until that finds nothing nearer. Where fewer than
        ``number`` are found, the rest have an infinite distance.
        """
        held = np.broadcast_to(self.entries, (len(vectors), len(self.entries)))
        best = np.full(len(vectors), np.inf)
        while True:
            gap = np.sqrt(((vectors[:, None] - self.points[held]) ** 2).sum(2))
            gap[:, 1:][held[:, 1:] == held[:, :-1]] = np.inf
            order = np.argsort(gap, axis=1, kind="stable")[:, :number]
            near, gap = np.take_along_axis(held, order, 1), np.take_along_axis(gap, order, 1)
            reached = np.where(np.isfinite(gap), gap - 1e9, 0).sum(1)
            if (reached >= best).all():
                return near, gap
            best = np.minimum(best, reached)
            held = np.sort(np.concatenate([near, self.links[near[:, :beam]].reshape(len(near), -1)], axis=1), axis=1)


class Index:
    """Which lists a vector is filed under, and which ones a query reads."""

    def __init__(self, sample: np.ndarray, lists: int, k: int, recall: float, copies: int = 3,
                 border: float = 1.1, breadth: int = 256) -> None:
        self.centroids = Centroids(sample, lists)
        self.copies, self.border, self.breadth = copies, border, min(breadth, len(self.centroids.points))
        gap = self.centroids.near(sample[:1000], 1)[1]
        self.least = max(float(np.median(gap)) / 2, 1e-12)
        self.ratio = self._fit_ratio(sample, k, recall)

    def _fit_ratio(self, sample: np.ndarray, k: int, recall: float) -> float:
        """The distance ratio at which the sample's own nearest neighbours are found often enough."""
        filed = np.full((len(sample), self.copies), -1)
        for i, lists in enumerate(x for part in range(0, len(sample), 200) for x in self.file(sample[part:part + 200])):
            filed[i, :len(lists)] = lists
        needed = []
        for i in range(0, len(sample), max(1, len(sample) // 300)):
            gap = distances(sample[i:i + 1], sample)[0]
            gap[i] = np.inf
            true = np.argsort(gap, kind="stable")[:k]
            lists, far = self.centroids.near(sample[i:i + 1], self.breadth)
            ratio = np.full(len(self.centroids.points) + 1, np.inf)  # the last stands for no list
            ratio[lists[0]] = far[0] / max(far[0, 0], self.least)
            needed += ratio[filed[true]].min(axis=1).tolist()
        return float(np.quantile(needed, recall, method="higher")) if needed else np.inf

    def file(self, vectors: np.ndarray) -> list[np.ndarray]:
        """The lists of each vector: the nearest, and those almost as near."""
        lists, gap = self.centroids.near(vectors, self.copies)
        return [a[(g <= self.border * g[0]) & np.isfinite(g)] for a, g in zip(lists, gap, strict=True)]

    def route(self, queries: np.ndarray, sizes: np.ndarray, rows: int) -> list[np.ndarray]:
        """The lists that each query reads: all within the ratio, and as many as hold ``rows`` vectors."""
        lists, gap = self.centroids.near(queries, self.breadth)
        before = np.cumsum(sizes[lists], axis=1) - sizes[lists]
        wanted = (gap <= self.ratio * np.maximum(gap[:, :1], self.least)) | (before < rows)
        return [a[w & np.isfinite(g) & (sizes[a] > 0)] for a, w, g in zip(lists, wanted, gap, strict=True)]


def _search(postings: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The k nearest vectors of one block for each query, by exact distances."""
    query, near, score = [], [], []
    if postings.num_rows and queries.num_rows:
        ids, asked = postings["id"].to_numpy(), queries["id"].to_numpy()
        rows, wanted = matrix(postings["vector"]), matrix(queries["vector"])
        for i in range(0, len(asked), 256):
            about = distances(wanted[i:i + 256], rows)
            about[asked[i:i + 256, None] == ids] = np.inf
            edge = np.partition(about, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
            slack = 1e-9 * (1 + (wanted[i:i + 256] ** 2).sum(1) + (rows ** 2).sum(1).max())
            for q in range(len(about)):
                at = np.flatnonzero((about[q] <= edge[q] + slack[q]) & np.isfinite(about[q]))
                exact = np.sqrt(((rows[at] - wanted[i + q]) ** 2).sum(1))
                first = np.lexsort((ids[at], exact))[:k]
                query += [asked[i + q]] * len(first)
                near += ids[at[first]].tolist()
                score += exact[first].tolist()
    return pa.table({"query_id": pa.array(query, pa.int64()), "id": pa.array(near, pa.int64()),
                     "score": pa.array(score, pa.float64())})


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, recall: float = 0.97, key: str = "vec_id",
            vector: str = "embedding", list_rows: int = 1000, most_lists: int = 2048,
            sample_rows: int = 20_000) -> DataFrame:
    """The ``k`` nearest of ``vectors`` by Euclidean distance for each row of ``queries``.

    Both tables have a whole-number ``key`` and a ``vector`` column; a query never finds
    rows with its own key. Returns query_id, rank (from 1), the key and score, the exact
    distance; ties go to the smaller key. Centroids, and the ratio that gives the wanted
    ``recall``, are fitted on about ``sample_rows`` vectors; every vector is indexed.

    Null keys and vectors that are null, zero, hold null or non-finite components, or
    differ from the commonest length take no part. Rows that repeat a key with the same
    vector count once. Without vectors or queries there are no rows.
    """
    spark = vectors.sparkSession
    ship(spark)

    def clean(rows: DataFrame) -> DataFrame:
        return (rows.select(F.col(key).cast("bigint").alias("id"), F.col(vector).alias("vector"))
                .where(F.col("id").isNotNull() & usable(F.col("vector"))))

    rows = clean(vectors)
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").take(1)
    length, n = lengths[0] if lengths else (0, 0)
    rows, asked = (x.where(F.size("vector") == length) for x in (rows, clean(queries)))
    schema = "query_id bigint, id bigint, score double"
    if not n:
        found = spark.createDataFrame([], schema)
    else:
        picked = (rows if n <= sample_rows else rows.sample(sample_rows / n, seed=1)).select("vector").toArrow()
        index = spark.sparkContext.broadcast(
            Index(matrix(picked["vector"]), min(max(n // list_rows, 1), most_lists), k, recall))

        @F.arrow_udf("array<int>")
        def file(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                yield pa.array([x for i in range(0, len(batch), 200)
                                for x in index.value.file(matrix(batch[i:i + 200]))], pa.list_(pa.int32()))

        path = work_path(spark, "postings")
        rows.select("id", "vector", F.explode(file("vector")).alias("list")).write.parquet(path)
        postings = spark.read.parquet(path)
        sizes = np.zeros(most_lists, dtype="i8")
        for at, count in postings.groupBy("list").count().collect():
            sizes[at] = count

        @F.arrow_udf("array<int>")
        def route(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                yield pa.array([x for i in range(0, len(batch), 50)
                                for x in index.value.route(matrix(batch[i:i + 50]), sizes, 20 * k)],
                               pa.list_(pa.int32()))

        path = work_path(spark, "routes")
        asked.select("id", "vector", F.explode(route("vector")).alias("list")).write.parquet(path)
        routes = spark.read.parquet(path)
        asks = dict(routes.groupBy("list").count().collect())
        # At most one row a list, so this is small enough to broadcast.
        blocks = F.broadcast(spark.createDataFrame(
            [(at, int(-(-sizes[at] // BLOCK)), -(-count // BLOCK)) for at, count in asks.items()],
            "list int, blocks int, turns int"))
        number = F.explode(F.sequence(F.lit(0), F.col("_n") - 1))
        by = ["list", "block", "turn"]
        held = (postings.join(blocks, "list").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
                .withColumn("_n", F.col("turns")).withColumn("turn", number).select(*by, "id", "vector"))
        asking = (routes.join(blocks, "list").withColumn("turn", F.pmod(F.xxhash64("id"), "turns").cast("int"))
                  .withColumn("_n", F.col("blocks")).withColumn("block", number).select(*by, "id", "vector"))
        found = (held.groupBy(*by).cogroup(asking.groupBy(*by))
                 .applyInArrow(lambda left, right: _search(left, right, k), schema))
    # A vector filed under several lists is found several times.
    once = found.groupBy("query_id", "id").agg(F.min("score").alias("score"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return (once.withColumn("rank", place).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(key), "score"))
