"""Parquet datasets and table folders."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from harborline import schemas


def read_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of Parquet part files as one table.

    Files whose names start with '_' or '.' (commit markers, staging folders) are
    not data and are skipped by the reader.
    """
    return spark.read.parquet(path)


def concat_datasets(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Stack Parquet datasets by column name.

    Repeated rows stay; a column missing from one dataset is NULL in its rows;
    integer columns of different widths widen to the wider type. Columns appear
    in first-seen order.
    """
    frames = [read_dataset(spark, p) for p in paths]
    if not frames:
        raise ValueError("concat_datasets needs at least one path")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a table folder, stored as ``root/name.parquet``.

    Feed tables are read with their declared columns and types, in file order.
    """
    reader = spark.read.schema(schemas.schema(name)) if name in schemas.FEED_TABLES else spark.read
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_tables(spark: SparkSession, root: str, names: Sequence[str] = schemas.FEED_TABLES) -> dict[str, DataFrame]:
    """Read several tables of a table folder, keyed by name."""
    return {n: read_table(spark, root, n) for n in names}
