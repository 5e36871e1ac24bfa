"""Load the whole manifest feed: eleven tables, each spread over yearly files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from harborline import schemas
from harborline.sources.csv import read_csv


def read_feed(spark: SparkSession, paths_by_table: Mapping[str, Sequence[str]],
              **options: str) -> dict[str, DataFrame]:
    """Pair each feed table with its declared schema and its explicit list of files.

    The layout of the feed differs by year and snapshot, so paths are always given
    by the caller and never derived. Tables missing from the mapping read as empty
    typed tables, so later steps see every table.
    """
    unknown = set(paths_by_table) - set(schemas.FEED_TABLES)
    if unknown:
        raise ValueError(f"not feed tables: {sorted(unknown)}")
    return {t: read_csv(spark, list(paths_by_table.get(t, [])), schemas.schema(t), **options)
            for t in schemas.FEED_TABLES}
