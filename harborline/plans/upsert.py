"""Keep a table keyed by bill with its latest bill-of-lading record.

The table is a Parquet folder partitioned by ``key_bucket``, a hash bucket of
the key. A merge finds the buckets its records fall into, reads only those
buckets of the table (partition pruning), keeps the latest record per key over
old and new rows, and replaces just those buckets (dynamic partition
overwrite). The cost of a merge thus follows the buckets it touches, not the
size of the table.

The winner of a key is the maximum of a total order over whole records, so
merging the same records again, or in another order or batching, gives the
same table. New bucket contents are staged and swapped in when the job
commits; a merge stopped while swapping leaves some buckets replaced and
others not, and rerunning the same merge completes it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from harborline import schemas
from harborline.operators.cleaning import clean_billgen

BUCKET = "key_bucket"
#: Hash buckets of a keyed table; a merge rewrites only the buckets it touches.
#: Each bucket costs a folder and a commit step per merge, so choose about one
#: bucket per 1 to 2 GB of table (around a thousand for a table of terabytes)
#: when the table is created, and keep it for the table's life.
DEFAULT_BUCKETS = 16


def _folder(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether the table has data; a first merge that was killed can leave a folder without any."""
    fs, _ = _folder(spark, path)
    return bool(fs.globStatus(_folder(spark, f"{path}/{BUCKET}=*/part-*")[1]))


def _check_buckets(spark: SparkSession, path: str, buckets: int) -> None:
    """Keep the number of buckets beside the table, and refuse another: it would file keys twice."""
    fs, mark = _folder(spark, f"{path}/_buckets/{buckets}")
    marks = [f.getPath().getName() for f in fs.globStatus(_folder(spark, f"{path}/_buckets/*")[1]) or []]
    if not marks:
        fs.mkdirs(mark)
    elif str(buckets) not in marks:
        raise ValueError(f"the table at {path} has {marks[0]} buckets, not {buckets}")


def key_bucket(key: str, buckets: int = DEFAULT_BUCKETS) -> F.Column:
    """The bucket of a key: a hash of its value modulo ``buckets``."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def read_latest(spark: SparkSession, table_path: str, schema: StructType) -> DataFrame:
    """The keyed table without its bucket column; empty, with ``schema``, while nothing was merged."""
    if not _exists(spark, table_path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(table_path).drop(BUCKET)


def latest_per_key(records: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One record per non-NULL key: the greatest by ``order``, then by the whole record.

    NULL order values count as older than every value. Planned as a hash
    aggregate of ``max(struct)``, combined map-side, so a key holding a large
    share of the records is reduced before the shuffle.
    """
    cols = records.columns
    rest = [c for c in cols if c not in order]
    ranked = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest]).alias("_best")
    best = records.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(ranked).alias("_best"))
    return best.select(*[F.col(f"_best.{c}").alias(c) for c in cols])


def upsert_latest(spark: SparkSession, table_path: str, updates: DataFrame, key: str,
                  order: Sequence[str], buckets: int = DEFAULT_BUCKETS) -> list[int]:
    """Merge ``updates`` into the keyed table at ``table_path``; returns the buckets rewritten.

    ``buckets`` must stay the same for the life of a table; another number is refused.
    """
    incoming = updates.where(F.col(key).isNotNull())
    # At most ``buckets`` small integers come back to the driver.
    touched = sorted(r[0] for r in incoming.select(key_bucket(key, buckets).alias(BUCKET)).distinct().collect())
    if not touched:
        return []
    _check_buckets(spark, table_path, buckets)
    if _exists(spark, table_path):
        old = (spark.read.parquet(table_path).where(F.col(BUCKET).isin(touched)).drop(BUCKET)
               .select(*incoming.columns))
        incoming = old.unionByName(incoming)
    merged = latest_per_key(incoming, key, order).withColumn(BUCKET, key_bucket(key, buckets))
    # Rebalancing writes few files per bucket, and splits a large bucket over several tasks.
    (merged.hint("rebalance", F.col(BUCKET)).write.option("partitionOverwriteMode", "dynamic").mode("overwrite")
     .partitionBy(BUCKET).parquet(table_path))
    return touched


#: Bill-of-lading records are ordered by run date, then trade update date.
BILLGEN_ORDER = ("run_date", "trade_update_date")


def upsert_billgen(spark: SparkSession, table_path: str, billgen_batch: DataFrame,
                   buckets: int = DEFAULT_BUCKETS) -> list[int]:
    """Merge raw bill-of-lading records (text dates) into the latest-record table.

    Dates are parsed strictly first; an unparseable date is NULL and so older
    than any real date.
    """
    return upsert_latest(spark, table_path, clean_billgen(billgen_batch), "identifier", BILLGEN_ORDER, buckets)


def read_latest_billgen(spark: SparkSession, table_path: str) -> DataFrame:
    """The latest bill-of-lading record of every bill; no rows while nothing was merged."""
    raw = spark.createDataFrame([], schemas.schema("ams_billgen"))
    return read_latest(spark, table_path, clean_billgen(raw).schema)
