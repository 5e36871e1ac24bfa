"""Shipped-weight summaries, row counts and the summary preview.

"Weight statistics" are four doubles over the header weight converted to
kilograms (exactly ``Pounds`` divided by 2.2046, other units as they are):
``sum_weight``, ``average_weight``, ``max_weight``, ``min_weight``. NULL weights
are skipped, a group without any weight gets four NULLs, and NULL is an ordinary
group value. Every aggregate is a hash aggregate with a map-side partial step,
so a hot group is combined before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harborline.functions.dates import arrival_month
from harborline.functions.units import kilograms
from harborline.operators.joins import KEY, outer_product

MONTH = "arrival_date_year_month"
STAT_COLUMNS = ("sum_weight", "average_weight", "max_weight", "min_weight")
CONSIGNEE_SUMMARY_KEYS = ("consignee_name", "foreign_port_of_lading", "notify_party_name",
                          "description_text", MONTH)


def weight_stats(w: str = "weight") -> list:
    """The four weight statistics over a double column."""
    return [F.sum(w).alias("sum_weight"), F.avg(w).alias("average_weight"),
            F.max(w).alias("max_weight"), F.min(w).alias("min_weight")]


def _converted(header: DataFrame) -> DataFrame:
    """Header rows with kilograms and the arrival month, pruned to what summaries use."""
    return header.select(KEY, "foreign_port_of_lading",
                         kilograms("weight", "weight_unit").alias("weight"),
                         arrival_month("actual_arrival_date").alias(MONTH))


def weight_by_month(header: DataFrame) -> DataFrame:
    """Weight statistics per month of actual arrival, over every raw header row."""
    return _converted(header).groupBy(MONTH).agg(*weight_stats())


def weight_by_port_month(header: DataFrame) -> DataFrame:
    """Weight statistics per foreign port of lading (as written) and arrival month."""
    return _converted(header).groupBy("foreign_port_of_lading", MONTH).agg(*weight_stats())


#: What is kept of a group's weights so that statistics of several deliveries can be merged.
PARTIAL_COLUMNS = ("weight_sum", "weight_count", "weight_max", "weight_min")
#: Group columns of each summary dataset.
SUMMARY_KEYS = {"summonthweight": (MONTH,), "sumportweight": ("foreign_port_of_lading", MONTH),
                "sumconsigneeweight": CONSIGNEE_SUMMARY_KEYS}


def partial_summaries(header: DataFrame, consignee: DataFrame, cargodesc: DataFrame,
                      shipper: DataFrame) -> dict[str, DataFrame]:
    """The partial statistics of one delivery for each summary dataset, by its name."""
    weights = _converted(header)
    sums = [F.sum("weight"), F.count("weight"), F.max("weight"), F.min("weight")]
    named = [c.alias(n) for c, n in zip(sums, PARTIAL_COLUMNS, strict=True)]
    return {"summonthweight": weights.groupBy(MONTH).agg(*named),
            "sumportweight": weights.groupBy("foreign_port_of_lading", MONTH).agg(*named),
            "sumconsigneeweight": _consignee_partials(header, consignee, cargodesc, shipper)}


def merge_partials(partials: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Weight statistics per group from the partial statistics of all deliveries.

    Sums and counts add up; a maximum or minimum is that of the parts. A group without any
    weight keeps four NULLs.
    """
    merged = partials.groupBy(*keys).agg(F.sum("weight_sum").alias("sum_weight"), F.sum("weight_count").alias("_n"),
                                         F.max("weight_max").alias("max_weight"), F.min("weight_min").alias("min_weight"))
    return merged.select(*keys, "sum_weight", F.try_divide("sum_weight", "_n").alias("average_weight"),
                         "max_weight", "min_weight")


def weight_by_consignee(header: DataFrame, consignee: DataFrame, cargodesc: DataFrame,
                        shipper: DataFrame) -> DataFrame:
    """Weight statistics per consignee, lading port, shipper, description and month.

    The statistics are those of the four-table full outer join on ``identifier``
    (see :mod:`harborline.operators.joins`): a header weight counts once per
    combination of its bill's consignee, cargo and shipper rows, so sums exceed
    :func:`weight_by_month`'s. ``notify_party_name`` is the shipper's name.

    The join is never materialized row by row. Each input is first reduced to
    one row per (identifier, grouping value) carrying what the statistics need:
    the header's sum, count, max and min of weight per (identifier, port, month)
    and each child's row count per (identifier, its name or description). The
    reduced inputs are joined, and a joined row stands for the product of its
    counts: its weight sum and count scale by the children's counts while max
    and min are unchanged. The results equal the row-by-row join's, but a bill
    with thousands of cargo lines and few distinct descriptions costs few rows,
    and the reduction happens map-side before any shuffle.
    """
    return _consignee_partials(header, consignee, cargodesc, shipper).select(
        *CONSIGNEE_SUMMARY_KEYS, F.col("weight_sum").alias("sum_weight"),
        F.try_divide("weight_sum", "weight_count").alias("average_weight"),
        F.col("weight_max").alias("max_weight"), F.col("weight_min").alias("min_weight"))


def _consignee_partials(header: DataFrame, consignee: DataFrame, cargodesc: DataFrame, shipper: DataFrame) -> DataFrame:
    """Partial statistics per group of :func:`weight_by_consignee`."""
    h = (_converted(header).groupBy(KEY, "foreign_port_of_lading", MONTH)
         .agg(F.sum("weight").alias("_s"), F.count("weight").alias("_n"),
              F.max("weight").alias("_mx"), F.min("weight").alias("_mn")))
    c = consignee.groupBy(KEY, "consignee_name").agg(F.count(F.lit(1)).alias("_c"))
    s = shipper.groupBy(KEY, "notify_party_name").agg(F.count(F.lit(1)).alias("_sh"))
    d = cargodesc.groupBy(KEY, "description_text").agg(F.count(F.lit(1)).alias("_d"))

    joined = outer_product([h, c, s, d])
    times = (F.coalesce(F.col("_c"), F.lit(1)) * F.coalesce(F.col("_sh"), F.lit(1))
             * F.coalesce(F.col("_d"), F.lit(1)))
    weighted = joined.select(*CONSIGNEE_SUMMARY_KEYS, (F.col("_s") * times).alias("_s"),
                             (F.col("_n") * times).alias("_n"), "_mx", "_mn")
    return (weighted.groupBy(*CONSIGNEE_SUMMARY_KEYS)
            .agg(F.sum("_s").alias("weight_sum"), F.sum("_n").alias("weight_count"),
                 F.max("_mx").alias("weight_max"), F.min("_mn").alias("weight_min")))


def preview(df: DataFrame, order_by: list[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows in key order, each key ascending with NULLs last.

    Planned as a per-partition top-k merged into one result, never a full sort.
    """
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in order_by]).limit(n)


def summary_preview(consignee_summary: DataFrame, n: int = 20) -> DataFrame:
    """The first rows of the consignee weight summary in key order."""
    return preview(consignee_summary, list(CONSIGNEE_SUMMARY_KEYS), n)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows per table, counting everything read: NULL keys, header lines, repeats.

    All tables are scanned in one job: each contributes only its name (no data
    columns are read), the union is counted per name with a map-side partial
    count, and a table without rows still gets a zero.
    """
    names = list(tables)
    tagged = None
    for name, df in tables.items():
        part = df.select(F.lit(name).alias("table_name"))
        tagged = part if tagged is None else tagged.unionByName(part)
    counts = tagged.groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count"))
    spine = tagged.sparkSession.createDataFrame([(n,) for n in names], "table_name string")
    return (spine.join(counts, "table_name", "left")
            .select("table_name", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")))


def total_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row: the total number of rows read over all tables."""
    union = None
    for df in tables.values():
        part = df.select(F.lit(1).alias("_one"))
        union = part if union is None else union.unionByName(part)
    return union.agg(F.count(F.lit(1)).cast("bigint").alias("rows_processed"))
