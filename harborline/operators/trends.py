"""Rankings, rolling windows and roll-ups over the port-month weight summary.

The windows here run over already-aggregated port-month rows: one partition per
month holds at most one row per port, and one partition per port at most one
row per month, so no window partition grows with the raw data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harborline.functions.dates import arrival_month, month_index
from harborline.functions.units import kilograms
from harborline.operators.summaries import weight_by_port_month

MONTH = "arrival_date_year_month"
PORT = "foreign_port_of_lading"


def port_rank_by_month(header: DataFrame) -> DataFrame:
    """Rank lading ports by shipped weight within each arrival month; ties share a rank."""
    ports = weight_by_port_month(header).where(
        F.col(PORT).isNotNull() & F.col(MONTH).isNotNull() & F.col("sum_weight").isNotNull())
    w = Window.partitionBy(MONTH).orderBy(F.col("sum_weight").desc())
    return ports.select(MONTH, PORT, "sum_weight", F.rank().over(w).alias("port_rank"))


def rolling_port_weight(header: DataFrame, months: int = 3) -> DataFrame:
    """Per port and month, the weight over that calendar month and the ``months - 1`` before it.

    The frame is a range over a month number, so a month the port lacks is a
    gap, never skipped over.
    """
    ports = weight_by_port_month(header).where(F.col(PORT).isNotNull() & F.col(MONTH).isNotNull())
    w = (Window.partitionBy(PORT).orderBy(month_index(MONTH)).rangeBetween(-(months - 1), 0))
    return ports.select(PORT, MONTH, F.sum("sum_weight").over(w).alias(f"sum_weight_{months}m"))


def weight_rollup_port_month(header: DataFrame) -> DataFrame:
    """Port-month weight totals with per-port subtotals (level 1) and a grand total (level 2)."""
    rows = header.select(PORT, arrival_month("actual_arrival_date").alias(MONTH),
                         kilograms("weight", "weight_unit").alias("_w"))
    return (rows.rollup(PORT, MONTH)
            .agg(F.sum("_w").alias("sum_weight"), F.count(F.lit(1)).alias("header_rows"),
                 (F.grouping(PORT) + F.grouping(MONTH)).cast("int").alias("grouping_level"))
            .select(PORT, MONTH, "grouping_level", "sum_weight", "header_rows"))


def lading_port_seasonality(header: DataFrame) -> DataFrame:
    """Each lading port's weight per arrival month as a share of its weight that year.

    Rows of ``weight_by_port_month`` with a port and a month; the share divides
    by the port's yearly total (NULL when that total is NULL or zero). The
    window holds one port-year's months, at most twelve rows.
    """
    ports = (weight_by_port_month(header).where(F.col(PORT).isNotNull() & F.col(MONTH).isNotNull())
             .select(PORT, F.substring(MONTH, 1, 4).cast("int").alias("year"), MONTH, "sum_weight"))
    year_total = F.sum("sum_weight").over(Window.partitionBy(PORT, "year"))
    return ports.select(PORT, "year", MONTH, "sum_weight",
                        F.try_divide(F.col("sum_weight"), year_total).alias("share_of_year"))
