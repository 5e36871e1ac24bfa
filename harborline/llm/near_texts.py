"""Similarity join of texts on word shingles by chosen paths.

A text is the set of its word five-grams. Each run sends every set down a path of
tokens sampled from it, so that sets which share the tokens meet; buckets that are
still large are split again on a further token. In small buckets all sets are
compared by sketches. After so many runs that pairs at the threshold are all but
certain to have met, the sets that may be alike form groups, and every pair within a
group is measured exactly. Equal sets are one class and are compared once, and
groups of any size are cut into tiles whose result is one row per set.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harborline.llm.workers import ship, slices
from harborline.operators.components import component_labels
from harborline.session import work_path

#: Min-hashes in a sketch, and tokens on a path.
SKETCH, DEPTH = 128, 3
#: Sets in a bucket, and texts on one side of a tile, that are compared in one task.
BUCKET, TILE = 1000, 128
#: Words whose hash a worker remembers.
REMEMBERED = 600_000

_WORD = re.compile(r"\w+")
_ODD = np.random.default_rng(7).integers(1, 2**63, (2, SKETCH), dtype="u8") * np.uint64(2) + np.uint64(1)


class Shingler:
    """Turns texts into sorted arrays of distinct hashed shingles inside one Python process."""

    def __init__(self, words: int) -> None:
        self.words = words
        self.known: dict[str, int] = {}

    def __call__(self, text: str) -> np.ndarray:
        """A text with fewer words than a shingle has one shingle of them all; without words it has none."""
        found = _WORD.findall(text.lower())
        known = self.known
        if len(known) > REMEMBERED:
            known.clear()
        for word in set(found).difference(known):
            known[word] = xxhash.xxh3_64_intdigest(word)
        hashes = np.fromiter(map(known.__getitem__, found), "u8", len(found))
        size = min(self.words, len(hashes))
        total = np.zeros(len(hashes) - size + 1 if size else 0, "u8")
        for i in range(size):
            total = (total + hashes[i:i + len(total)]) * np.uint64(0x9E3779B97F4A7C15)
            total ^= total >> np.uint64(29)
        return np.unique(total)


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over the shingles."""
    low = np.full(SKETCH, 2**32 - 1, "u8")
    for i in range(0, len(shingles), 2048):
        mixed = shingles[i:i + 2048, None] * _ODD[0] + _ODD[1]
        low = np.minimum(low, (mixed >> np.uint64(32)).min(axis=0))
    return low.astype("u4")


def runs_for(least: float, recall: float) -> int:
    """Runs after which a pair at the threshold has met with the probability ``recall`` on paths of full depth."""
    return math.ceil(math.log(1 - recall) / math.log(1 - least**DEPTH))


def equal_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each ``key`` that has several, from batches sorted by it."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest is not None else table
        keys = table["key"].to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, int)
        for a, b in zip(starts, starts[1:], strict=False):
            if b - a > 1:
                yield table.slice(a, b - a)
        rest = table.slice(starts[-1]) if len(starts) else table
    if rest is not None and rest.num_rows > 1:
        yield rest


def _connect(ids: list[str], sketches: np.ndarray, least: float) -> Iterator[tuple[str, str]]:
    """Links that join all sets of a bucket whose sketches agree on enough min-hashes."""
    left = np.arange(len(ids))
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            alike = (sketches[left] == sketches[at]).sum(axis=1) >= least * SKETCH
            yield from ((ids[at], ids[i]) for i in left[alike])
            reached += left[alike].tolist()
            left = left[~alike]


def _measure(sets: list[np.ndarray], first: np.ndarray, least: float) -> np.ndarray:
    """Which pairs of sets have a Jaccard similarity of at least ``least``; pairs within one side are left out."""
    sizes = np.array([len(s) for s in sets], dtype="f8")
    owner = np.repeat(np.arange(len(sets)), sizes.astype(int))
    _, token, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[token] > 1
    owner, token = owner[shared], np.unique(token[shared], return_inverse=True)[1]
    order = np.argsort(token, kind="stable")
    owner, token = owner[order], token[order]
    common = np.zeros((len(sets), len(sets)))
    for start in range(0, int(token[-1]) + 1 if len(token) else 0, 4096):
        a, b = np.searchsorted(token, [start, start + 4096])
        has = np.zeros((len(sets), 4096), dtype="f4")
        has[owner[a:b], token[a:b] - start] = 1
        common += has @ has.T
    links = common >= least * (sizes[:, None] + sizes - common) - 1e-9
    if not first.all():
        links &= first[:, None] != first
    links[np.arange(len(sets)), np.arange(len(sets))] = False
    return links


def _blocks(n: Column, rows: int) -> Column:
    """Into how many blocks a group of n is cut; very large groups get larger blocks, to be copied less often."""
    return F.ceil(n / F.least(F.greatest(n / 16, F.lit(rows)), F.lit(rows * 20))).cast("int")


def _tiled(rows: DataFrame, by: str, member: str, blocks: Column) -> DataFrame:
    """Each row once for every tile that its block is part of; any two rows of a group meet in one tile."""
    return (rows.withColumn("_blocks", blocks).withColumn("block", F.pmod(F.xxhash64(member), "_blocks").cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
            .withColumn("key", F.concat_ws(":", by, F.least("block", "_other"), F.greatest("block", "_other")))
            .withColumn("first", F.col("block") <= F.col("_other")).drop("_blocks", "_other"))


def _candidates(classes: DataFrame, least: float, recall: float) -> DataFrame:
    """Links (src, dst) that join all classes which may be alike."""
    spark = classes.sparkSession
    path = work_path(spark, "paths")
    steps = [F.xxhash64("run", *[F.col("path")[i] for i in range(depth + 1)]).alias(f"step{depth}") for depth in range(DEPTH)]
    classes.select("class", F.posexplode("paths").alias("run", "path")).select("class", *steps).write.parquet(path)
    rows = spark.read.parquet(path).withColumn("bucket", F.col("step0"))
    for depth in range(1, DEPTH):
        # Written, so that Spark knows its size: at most one bucket for every BUCKET rows is large.
        path = work_path(spark, "large-buckets")
        rows.groupBy("bucket").count().where(F.col("count") > BUCKET).select("bucket", F.lit(True).alias("large")).write.parquet(path)
        large = spark.read.parquet(path)
        if large.isEmpty():
            break
        rows = (rows.join(large, "bucket", "left")
                .withColumn("bucket", F.when(F.col("large"), F.col(f"step{depth}")).otherwise(F.col("bucket"))).drop("large"))
    # Most sets are alone in their buckets; only the others need their sketches.
    shared = rows.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = rows.select("bucket", "class").join(shared, "bucket").join(classes.select("class", "sketch"), "class")
    tiles = _tiled(members, "bucket", "class", _blocks(F.col("n"), BUCKET))
    margin = least - 5 * math.sqrt(least * (1 - least) / SKETCH)  # five standard errors of a sketch

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in equal_keys(batches):
            sketches = np.frombuffer(b"".join(bucket["sketch"].to_pylist()), "u1").reshape(-1, SKETCH)
            if links := list(_connect(bucket["class"].to_pylist(), sketches, margin)):
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*links, strict=True)], ["src", "dst"])

    return (tiles.select(F.xxhash64("key").alias("key"), "class", "sketch").repartition("key")
            .sortWithinPartitions("key").mapInArrow(compare, "src string, dst string"))


def join_similar(documents: DataFrame, least: float = 0.8, words: int = 5, recall: float = 0.999,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """Link documents whose word shingles have a Jaccard similarity of at least ``least``.

    Returns for every row: the key, ``class_id`` (the smallest key with the same set of
    shingles), ``n_links`` (other documents linked directly, equal ones included),
    ``group_id`` (the smallest key reachable by links) and ``kept`` (true for one row of
    each group, which has that key). Null texts and texts without words link with
    nothing. Rows that repeat a key stay separate documents, except that ``kept`` is
    true for each of them; a null key is the smallest only among null keys.
    """
    spark = documents.sparkSession
    ship(spark)
    runs = runs_for(least, recall)
    schema = "struct<class: string, sketch: binary, paths: array<array<bigint>>>"

    @F.arrow_udf(schema)
    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        shingler = Shingler(words)
        coordinates = np.random.default_rng(11).permuted(np.tile(np.arange(SKETCH), (runs, 1)), axis=1)[:, :DEPTH]
        kind = pa.struct([("class", pa.string()), ("sketch", pa.binary()), ("paths", pa.list_(pa.list_(pa.int64())))])
        for texts in batches:
            out = []
            for t in (t for part in slices(texts) for t in part):
                shingles = shingler(t)
                low = min_hashes(shingles)
                out.append({"class": xxhash.xxh3_128_hexdigest(shingles.tobytes()), "sketch": low.astype("u1").tobytes(),
                            "paths": low[coordinates].tolist()} if len(shingles) else None)
            yield pa.array(out, kind)

    rows = documents.select(F.col(key).alias("id"), F.col(text).alias("text"))
    rows = rows.withColumn("row", F.xxhash64("id", "text"))
    path = work_path(spark, "sketches")
    rows.select("id", "row", sketch("text").alias("_")).select("id", "row", "_.*").write.parquet(path)
    sketched = spark.read.parquet(path)
    path = work_path(spark, "classes")
    (sketched.where(F.col("class").isNotNull()).groupBy("class")
     .agg(F.min("id").alias("class_id"), F.count("*").alias("copies"), F.min("row").alias("row"),
          F.first("sketch").alias("sketch"), F.first("paths").alias("paths")).write.parquet(path))
    classes = spark.read.parquet(path)

    groups = component_labels(_candidates(classes, least, recall))
    members = groups.select(F.col("node").alias("class"), F.col("component").alias("group")).unionByName(
        groups.select(F.col("component").alias("class"), F.col("component").alias("group")).distinct())
    sizes = members.groupBy("group").agg(F.count("*").alias("n")).checkpoint()
    chosen = (members.join(sizes, "group").join(classes.select("class", "row", "copies"), "class"))
    texts = rows.select("row", "text").join(chosen, "row").dropDuplicates(["class"])
    tiles = _tiled(texts, "group", "class", _blocks(F.col("n"), TILE))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(words)
        for tile in equal_keys(batches):
            names, copies = np.array(tile["class"].to_pylist(), dtype=object), tile["copies"].to_numpy()
            block = tile["block"].to_numpy()
            links = _measure([shingler(t) for t in tile["text"].to_pylist()], block == block[0], least)
            found = np.flatnonzero(links.any(axis=1))
            if len(found):
                root = _roots(links)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names[found]), pa.array(links[found] @ copies), pa.array(names[root[found]])],
                    ["class", "n", "root"])

    path = work_path(spark, "links")
    (tiles.select("key", "class", "copies", "block", "text").repartition("key").sortWithinPartitions("key")
     .mapInArrow(measure, "class string, n bigint, root string").write.parquet(path))
    found = spark.read.parquet(path)
    joined = component_labels(found.select(F.col("class").alias("src"), F.col("root").alias("dst")))
    named = (classes.select("class", "class_id", "copies")
             .join(found.groupBy("class").agg(F.sum("n").alias("n")), "class", "left")
             .join(joined.withColumnRenamed("node", "class"), "class", "left")
             .withColumn("component", F.coalesce("component", "class")))
    path = work_path(spark, "named")
    named.write.parquet(path)
    named = spark.read.parquet(path)
    smallest = named.groupBy("component").agg(F.min("class_id").alias("group_id")).checkpoint()
    result = named.join(smallest, "component").select(
        "class", "class_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "group_id")
    path = work_path(spark, "result")
    result.write.parquet(path)
    return (sketched.select("id", "class").join(spark.read.parquet(path), "class", "left")
            .select(F.col("id").alias(key), F.coalesce("class_id", "id").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("group_id", "id").alias("group_id"))
            .withColumn("kept", F.col(key).eqNullSafe(F.col("group_id"))))


def _roots(links: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row that it is joined to."""
    root = np.full(len(links), -1)
    for start in range(len(links)):
        if root[start] < 0:
            reached = np.zeros(len(links), dtype=bool)
            reached[start] = True
            new = reached
            while new.any():
                new = links[new].any(axis=0) & ~reached
                reached |= new
            root[reached] = start
    return root
