"""Data-quality checks of the raw feed."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

KEY = "identifier"


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _header_line(df: DataFrame) -> F.Column:
    """True when every string column holds exactly its own column name: a CSV header read as data."""
    checks = [F.col(f.name) == F.lit(f.name) for f in df.schema.fields if isinstance(f.dataType, StringType)]
    if not checks:
        return F.lit(False)
    cond = checks[0]
    for c in checks[1:]:
        cond = cond & c
    return F.coalesce(cond, F.lit(False))


def table_quality(name: str, df: DataFrame) -> DataFrame:
    """One row of quality counts for one table.

    The table is grouped by all of its columns (NULLs equal), with exact repeats
    combined map-side; rows, keyless rows, header lines and repeats are then
    sums over the distinct rows.
    """
    distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return distinct_rows.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col(KEY).isNull(), F.col("_n"))), F.lit(0)).cast("bigint")
        .alias("null_identifier_rows"),
        F.coalesce(F.sum(F.when(_header_line(df), F.col("_n"))), F.lit(0)).cast("bigint")
        .alias("header_line_rows"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"),
    ).select(F.lit(name).alias("table_name"), "*")


def feed_quality_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per-table counts: rows, missing keys, header lines read as data, exact repeats."""
    return _union([table_quality(n, df) for n, df in tables.items()])


def orphan_child_rows(header: DataFrame, children: Mapping[str, DataFrame]) -> DataFrame:
    """Rows and bills of each child table whose bill has no header row.

    Child rows are first reduced to a row count per (table, identifier), so a
    bill with a huge share of a table's rows is one row before the anti join
    against the distinct header identifiers.
    """
    per_bill = _union([df.select(F.lit(n).alias("table_name"), KEY).where(F.col(KEY).isNotNull())
                       for n, df in children.items()]).groupBy("table_name", KEY).agg(
        F.count(F.lit(1)).alias("_rows"))
    header_ids = header.select(KEY).where(F.col(KEY).isNotNull()).distinct()
    orphans = (per_bill.join(header_ids, KEY, "left_anti").groupBy("table_name")
               .agg(F.sum("_rows").alias("orphan_rows"), F.count(F.lit(1)).alias("orphan_bills")))
    spine = header.sparkSession.createDataFrame([(n,) for n in children], "table_name string")
    zero = F.lit(0).cast("bigint")
    return (spine.join(orphans, "table_name", "left")
            .select("table_name", F.coalesce(F.col("orphan_rows").cast("bigint"), zero).alias("orphan_rows"),
                    F.coalesce("orphan_bills", zero).alias("orphan_bills")))


def header_version_conflicts(header: DataFrame) -> DataFrame:
    """Bills whose header was filed in two or more differing versions.

    ``statuses`` holds the sorted distinct record statuses; a bill has only a
    handful, so the list stays small.
    """
    versions = (header.where(F.col(KEY).isNotNull()).groupBy(*header.columns)
                .agg(F.count(F.lit(1)).alias("_n")))
    per_bill = versions.groupBy(KEY).agg(
        F.sum("_n").cast("bigint").alias("header_rows"), F.count(F.lit(1)).alias("versions"),
        F.countDistinct("weight").alias("weights"),
        F.array_sort(F.collect_set("record_status_indicator")).alias("statuses"))
    return per_bill.where(F.col("versions") >= 2)
