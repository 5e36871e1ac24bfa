"""Near-duplicate vectors by int8 tile products with rigorous error bounds.

All vectors of a label are compared, tile by tile. A tile multiplies vectors
rounded to 8-bit integers; each vector's own rounding error bounds how far such a
product can be from the true cosine. Only pairs that the bound leaves open are
computed again in double precision. A tile returns one row per linked vector,
however many links it finds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harborline.llm.vectors import matrix, usable
from harborline.llm.workers import ship
from harborline.operators.components import component_labels
from harborline.session import work_path

#: Vectors on one side of a tile: at least, and at most.
TILE = (1024, 16384)


def _rounded(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Integers from -127 to 127, each row's scale, and the length of each row's rounding error."""
    scale = np.abs(unit).max(axis=1, keepdims=True) / 127
    whole = np.rint(unit / scale)
    error = np.linalg.norm(unit - whole * scale, axis=1) + 1e-12
    # Single precision adds up such products exactly for up to 1040 components.
    return whole.astype("f4" if unit.shape[1] <= 1040 else "f8"), scale[:, 0], error


def linked(left: np.ndarray, right: np.ndarray, least: float) -> np.ndarray:
    """Whether the cosine of each pair of unit vectors is at least ``least``."""
    (a, a_scale, a_error), (b, b_scale, b_error) = _rounded(left), _rounded(right)
    about = (a @ b.T) * a_scale[:, None] * b_scale
    bound = a_error[:, None] + b_error + a_error[:, None] * b_error
    links = about - bound >= least
    rows, columns = np.nonzero((about + bound >= least) & ~links)
    for i in range(0, len(rows), 100_000):
        r, c = rows[i:i + 100_000], columns[i:i + 100_000]
        links[r, c] = np.einsum("ij,ij->i", left[r], right[c]) >= least
    return links


def _compare(tile: pa.Table, least: float, strip: int = 1024) -> pa.Table:
    """Links found for each vector of a tile, and the smallest vector it is joined to there."""
    ids, copies = tile["id"].to_numpy(), tile["copies"].to_numpy()
    unit = matrix(tile["vector"])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    first = (tile["block"].to_numpy() == tile["row"].to_numpy())
    own = bool(first.all())
    left, right = np.flatnonzero(first), np.arange(len(ids)) if own else np.flatnonzero(~first)
    n, root = np.zeros(len(ids), dtype="i8"), ids.copy()
    edges = []
    for i in range(0, len(left), strip):
        at = left[i:i + strip]
        links = linked(unit[at], unit[right], least)
        if own:
            links[np.arange(len(at)), at] = False
        n[at] += links @ copies[right]
        if not own:
            n[right] += copies[at] @ links
        edges.append((at, right, links))
    changed = True
    while changed:  # every round spreads the smallest id one link further
        before = root.copy()
        for at, across, links in edges:
            for k in np.flatnonzero(links.any(axis=1)):
                near = across[links[k]]
                low = min(root[at[k]], root[near].min())
                root[at[k]] = low
                root[near] = low
        changed = bool((root != before).any())
    found = n > 0
    return pa.table({"id": ids[found], "n": n[found], "root": root[found]})


def near_duplicates(vectors: DataFrame, least: float = 0.93, key: str = "vec_id", vector: str = "embedding",
                    label: str = "label") -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``least``.

    Returns for every row: the key, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest key reachable by links) and ``kept`` (true for that
    smallest one). Rows with a null key or label, and vectors that are null, zero or
    hold null or non-finite components, link with nothing; neither do vectors of
    different length. A repeated row is one more vector with that key.
    """
    spark = vectors.sparkSession
    ship(spark)
    rows = vectors.select(F.col(key).alias("id"), F.col(label).alias("label"),
                          F.col(vector).cast("array<double>").alias("vector"))
    takes_part = F.col("id").isNotNull() & F.col("label").isNotNull() & usable(F.col("vector"))

    # Equal vectors are compared once.
    path = work_path(spark, "vectors")
    (rows.where(takes_part).groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
     .write.parquet(path))
    distinct = spark.read.parquet(path)
    of = ["label", "length"]
    sized = distinct.withColumn("length", F.size("vector"))
    blocks = F.ceil(F.col("n") / F.least(F.greatest(F.col("n") / 32, F.lit(TILE[0])), F.lit(TILE[1]))).cast("int")
    counts = sized.groupBy(*of).agg(F.count("*").alias("n")).select(*of, blocks.alias("blocks")).checkpoint()
    tiles = (sized.join(counts, of).withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("row", F.least("block", "other")).withColumn("column", F.greatest("block", "other")))
    key_type = rows.schema["id"].dataType.simpleString()
    found_path = work_path(spark, "links")
    (tiles.select(*of, "row", "column", "block", "id", "copies", "vector").groupBy(*of, "row", "column")
     .applyInArrow(lambda tile: _compare(tile, least), f"id {key_type}, n bigint, root {key_type}")
     .write.parquet(found_path))
    found = spark.read.parquet(found_path)

    components = component_labels(found.select(F.col("id").alias("src"), F.col("root").alias("dst")))
    links = found.groupBy("id").agg(F.sum("n").alias("n"))
    classes_path = work_path(spark, "classes")
    (distinct.join(links, "id", "left").join(components.withColumnRenamed("node", "id"), "id", "left")
     .select("label", "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
             F.coalesce("component", "id").alias("component_id")).write.parquet(classes_path))
    classes = spark.read.parquet(classes_path)
    alone = rows.where(~takes_part).select("id", F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"))
    return (rows.where(takes_part).join(classes, ["label", "vector"]).select("id", "n_links", "component_id")
            .unionByName(alone).withColumn("kept", F.col("id").eqNullSafe(F.col("component_id")))
            .withColumnRenamed("id", key))
