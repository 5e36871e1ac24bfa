"""Streaming jobs over header files arriving in a watched folder.

Every job keeps its progress in a checkpoint folder (which must be on shared
storage), so a stopped job restarts where it left off: each input file is
processed exactly once and state (running aggregates, rows already seen)
survives restarts. Jobs can run continuously or, with ``available_now``,
process what has arrived and stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from harborline import schemas
from harborline.operators.cleaning import clean_header
from harborline.operators.summaries import weight_by_month
from harborline.sources.csv import CSV_READ_OPTIONS


def read_header_stream(spark: SparkSession, watch_dir: str, fmt: str = "csv",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Header rows of files arriving in ``watch_dir``, with the declared header schema.

    ``fmt`` is ``csv`` (headerless, typed by position, bad values NULL) or
    ``parquet``. Files are picked up in arrival order.
    """
    reader = spark.readStream.schema(schemas.schema("ams_header"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fmt == "csv":
        # Arriving files are small, so each is read by one task, which keeps line breaks in texts.
        return reader.options(**CSV_READ_OPTIONS).option("multiLine", "true").csv(watch_dir)
    if fmt == "parquet":
        return reader.parquet(watch_dir)
    raise ValueError(f"unsupported format {fmt!r}")


#: Files one micro-batch takes at most, so a backlog is worked off in bounded batches.
MAX_FILES_PER_TRIGGER = 1000


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")


def start_feed_append(spark: SparkSession, watch_dir: str, lake_path: str, checkpoint: str,
                      fmt: str = "csv", available_now: bool = True,
                      max_files_per_trigger: int = MAX_FILES_PER_TRIGGER) -> StreamingQuery:
    """Clean arriving header rows as the published header and append them to a Parquet table.

    The file sink records every committed batch in the table's metadata log,
    and the checkpoint records which files each batch read, so after a restart
    no file is skipped or appended twice. Read the table with
    ``spark.read.parquet(lake_path)``, which honours that log.
    """
    cleaned = clean_header(read_header_stream(spark, watch_dir, fmt, max_files_per_trigger))
    writer = (cleaned.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", lake_path))
    return _trigger(writer, available_now).start()


def start_weight_by_month(spark: SparkSession, watch_dir: str, result_path: str, checkpoint: str,
                          fmt: str = "parquet", available_now: bool = True,
                          max_files_per_trigger: int = MAX_FILES_PER_TRIGGER) -> StreamingQuery:
    """Keep the monthly weight statistics current as header rows arrive.

    The per-month sums, counts, maxima and minima live in the checkpointed
    state store, one entry per month, so late rows for old months still update
    them and nothing is dropped. After each batch the complete result is
    written as a new snapshot ``result_path/epoch=<n>``; a replayed batch
    rewrites its own snapshot. Read the current result with
    :func:`read_weight_by_month`.
    """
    summary = weight_by_month(read_header_stream(spark, watch_dir, fmt, max_files_per_trigger))

    def publish(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{result_path.rstrip('/')}/epoch={epoch:012d}")

    writer = (summary.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(publish))
    return _trigger(writer, available_now).start()


def read_weight_by_month(spark: SparkSession, result_path: str) -> DataFrame:
    """The newest committed snapshot written by :func:`start_weight_by_month`."""
    fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(result_path)
    fs = fs_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    epochs = sorted(s.getPath().getName() for s in fs.listStatus(fs_path)
                    if s.getPath().getName().startswith("epoch=")
                    and fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS")))
    if not epochs:
        raise FileNotFoundError(f"no committed snapshot under {result_path}")
    return spark.read.parquet(f"{result_path.rstrip('/')}/{epochs[-1]}")


def start_dedupe(spark: SparkSession, watch_dir: str, out_path: str, checkpoint: str,
                 fmt: str = "parquet", available_now: bool = True,
                 max_files_per_trigger: int = MAX_FILES_PER_TRIGGER) -> StreamingQuery:
    """Append each distinct header row once, however often and whenever its repeats arrive.

    Every column takes part in the comparison (NULLs equal). The rows already
    seen are kept in the checkpointed state store, hash-partitioned across the
    cluster; with no event time to expire them, the state holds one entry per
    distinct row, so a disk-backed state store suits large feeds.
    """
    rows = read_header_stream(spark, watch_dir, fmt, max_files_per_trigger)
    distinct = rows.dropDuplicates(rows.columns)
    writer = (distinct.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", out_path))
    return _trigger(writer, available_now).start()


def run_to_end(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an ``available_now`` query to finish, raising its error if it failed.

    Waits as long as it takes unless the caller sets a limit.
    """
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not finish in {timeout_s}s")
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))

