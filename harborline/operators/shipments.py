"""Operational reports over shipments, containers, carriers, ports and goods.

Counts of distinct things per group are computed by first reducing to one row
per (group, thing) with a partial, map-side step, then counting rows, so a hot
group never reaches a shuffle uncombined.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harborline.functions.dates import arrival_month, year_month
from harborline.functions.text import hs_chapter, trimmed_or_null
from harborline.functions.units import kilograms
from harborline.operators.bills import KEY, bill_container_counts
from harborline.operators.cleaning import clean_header
from harborline.operators.joins import hot_keys, skew_join

MONTH = "arrival_date_year_month"


def _keyed(df: DataFrame) -> DataFrame:
    return df.where(F.col(KEY).isNotNull())


def shipment_rollup(header: DataFrame, cargodesc: DataFrame, container: DataFrame,
                    hazmat: DataFrame, tariff: DataFrame) -> DataFrame:
    """One row per bill in the header with counts from each child table.

    Child rows that repeat exactly count once; counts are 0 when a table has
    nothing for the bill. Every per-bill aggregate is hash-partitioned on
    ``identifier``, so the left joins that assemble the row need no further
    shuffle.
    """
    base = _keyed(header).groupBy(KEY).agg(F.count(F.lit(1)).alias("header_rows"))
    cargo = (_keyed(cargodesc).distinct().groupBy(KEY)
             .agg(F.count(F.lit(1)).alias("cargo_lines"), F.sum("piece_count").alias("total_pieces")))
    hz = _keyed(hazmat).distinct().groupBy(KEY).agg(F.count(F.lit(1)).alias("hazmat_items"))
    tf = _keyed(tariff).distinct().groupBy(KEY).agg(F.count(F.lit(1)).alias("tariff_lines"))
    out = (base.join(cargo, KEY, "left").join(bill_container_counts(container), KEY, "left")
           .join(hz, KEY, "left").join(tf, KEY, "left"))
    zero = F.lit(0).cast("bigint")
    return out.select(KEY, "header_rows",
                      *[F.coalesce(c, zero).alias(c) for c in
                        ("cargo_lines", "total_pieces", "containers", "hazmat_items", "tariff_lines")])


def _bill_months(header: DataFrame) -> DataFrame:
    return (_keyed(header).groupBy(KEY)
            .agg(year_month(F.min("actual_arrival_date")).alias(MONTH)))


def container_mix_by_month(container: DataFrame, header: DataFrame) -> DataFrame:
    """Distinct containers per bill arrival month, container length and load status.

    A container that appears with several (length, status) values counts in each.
    """
    boxes = (container.select(KEY, "container_number", "container_length", "load_status")
             .where(F.col(KEY).isNotNull() & F.col("container_number").isNotNull()).distinct())
    return (boxes.join(_bill_months(header), KEY, "left")
            .groupBy(MONTH, "container_length", "load_status")
            .agg(F.count(F.lit(1)).alias("containers")))


def _per_bill_then_group(header: DataFrame, container: DataFrame, group: list[str]) -> DataFrame:
    """Bills, weight and containers per group of keyed header rows.

    Header rows are first reduced to one row per (group, bill) with the bill's
    weight in that group; container counts per bill are then attached, and the
    group totals are sums over its bills.
    """
    per_bill = (_keyed(header).groupBy(*group, KEY)
                .agg(F.sum(kilograms("weight", "weight_unit")).alias("_w")))
    return (per_bill.join(bill_container_counts(container), KEY, "left")
            .groupBy(*group)
            .agg(F.count(F.lit(1)).alias("bills"), F.sum("_w").alias("total_weight"),
                 F.coalesce(F.sum("containers"), F.lit(0)).cast("bigint").alias("containers")))


def carrier_monthly_volume(header: DataFrame, container: DataFrame) -> DataFrame:
    """Bills, weight and containers per ocean carrier and arrival month."""
    h = header.withColumn(MONTH, arrival_month("actual_arrival_date"))
    return (_per_bill_then_group(h, container, ["carrier_code", MONTH])
            .select("carrier_code", MONTH, "bills", "total_weight", "containers"))


def vessel_port_calls(header: DataFrame, container: DataFrame) -> DataFrame:
    """Bills and containers per vessel, US unlading port and arrival day."""
    h = header.where(F.col("vessel_name").isNotNull() & F.col("port_of_unlading").isNotNull()
                     & F.col("actual_arrival_date").isNotNull())
    return (_per_bill_then_group(h, container, ["vessel_name", "port_of_unlading", "actual_arrival_date"])
            .select("vessel_name", "port_of_unlading", "actual_arrival_date", "bills", "containers"))


def trade_lane_monthly(header: DataFrame) -> DataFrame:
    """Bills and weight per foreign lading port, US unlading port and arrival month."""
    group = ["foreign_port_of_lading", "port_of_unlading", MONTH]
    per_bill = (_keyed(header).withColumn(MONTH, arrival_month("actual_arrival_date"))
                .groupBy(*group, KEY).agg(F.sum(kilograms("weight", "weight_unit")).alias("_w")))
    return per_bill.groupBy(*group).agg(F.count(F.lit(1)).alias("bills"), F.sum("_w").alias("total_weight"))


def arrival_delay_by_port(header: DataFrame) -> DataFrame:
    """Punctuality per US unlading port and arrival month over distinct arrivals of each bill."""
    arrivals = (_keyed(header)
                .select(KEY, "port_of_unlading", "estimated_arrival_date", "actual_arrival_date")
                .where(F.col("estimated_arrival_date").isNotNull() & F.col("actual_arrival_date").isNotNull())
                .distinct()
                .select("port_of_unlading", arrival_month("actual_arrival_date").alias(MONTH),
                        F.datediff("actual_arrival_date", "estimated_arrival_date").alias("_delay")))
    return arrivals.groupBy("port_of_unlading", MONTH).agg(
        F.count(F.lit(1)).alias("arrivals"), F.avg("_delay").alias("avg_delay"),
        F.avg((F.col("_delay") > 0).cast("double")).alias("late_share"),
        F.max("_delay").alias("max_delay"))


def hazmat_by_class(hazmat: DataFrame) -> DataFrame:
    """Dangerous-goods items, bills and containers per (trimmed) hazard class."""
    items = (_keyed(hazmat)
             .select(trimmed_or_null("hazmat_class").alias("hazmat_class"), KEY, "container_number",
                     "hazmat_sequence_number")
             .distinct())
    return items.groupBy("hazmat_class").agg(
        F.count(F.lit(1)).alias("items"), F.countDistinct(KEY).alias("bills"),
        F.countDistinct(KEY, "container_number").alias("containers"))


def hs_chapter_weight(tariff: DataFrame) -> DataFrame:
    """Tariff lines, bills and kilograms per HS chapter."""
    lines = _keyed(tariff).select(
        KEY, hs_chapter("harmonized_number").alias("hs_chapter"),
        kilograms("harmonized_weight", "harmonized_weight_unit").alias("_w"))
    per_bill = lines.groupBy("hs_chapter", KEY).agg(F.count(F.lit(1)).alias("_n"), F.sum("_w").alias("_w"))
    return per_bill.groupBy("hs_chapter").agg(
        F.sum("_n").cast("bigint").alias("lines"), F.count(F.lit(1)).alias("bills"),
        F.sum("_w").alias("total_weight"))


def house_bills_per_master(billgen: DataFrame) -> DataFrame:
    """Bills and house bills consolidated under each (trimmed) master bill of lading."""
    rows = (_keyed(billgen)
            .select(trimmed_or_null("master_bol_number").alias("master_bol_number"), KEY,
                    trimmed_or_null("house_bol_number").alias("_house"))
            .where(F.col("master_bol_number").isNotNull()))
    return rows.groupBy("master_bol_number").agg(
        F.countDistinct(KEY).alias("bills"), F.countDistinct("_house").alias("house_bills"))


def carrier_punctuality(header: DataFrame) -> DataFrame:
    """Per ocean carrier and arrival year: distinct bill arrivals, late share, mean delay and rank.

    Arrivals are distinct (bill, carrier, estimated, actual) with both dates; a
    rank of 1 is the carrier with the smallest late share that year, then the
    smallest mean delay. The rank runs over the already aggregated carriers of
    one year, never over raw rows.
    """
    arrivals = (_keyed(header)
                .select(KEY, "carrier_code", "estimated_arrival_date", "actual_arrival_date")
                .where(F.col("estimated_arrival_date").isNotNull() & F.col("actual_arrival_date").isNotNull())
                .distinct()
                .select("carrier_code", F.year("actual_arrival_date").alias("year"),
                        F.datediff("actual_arrival_date", "estimated_arrival_date").alias("_delay")))
    per_carrier = arrivals.groupBy("carrier_code", "year").agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.avg((F.col("_delay") > 0).cast("double")).alias("late_share"),
        F.avg("_delay").alias("avg_delay"))
    w = Window.partitionBy("year").orderBy(F.col("late_share").asc(), F.col("avg_delay").asc())
    return per_carrier.select("carrier_code", "year", "arrivals", "late_share", "avg_delay",
                              F.rank().over(w).cast("int").alias("punctuality_rank"))


def hazmat_lanes(hazmat: DataFrame, header: DataFrame) -> DataFrame:
    """Dangerous-goods items and bills per hazard class, foreign lading port and US unlading port.

    An item is a distinct (bill, container, sequence number); it counts on every
    lane its bill's header rows name, ports exactly as written.
    """
    items = (_keyed(hazmat)
             .select(trimmed_or_null("hazmat_class").alias("hazmat_class"), KEY, "container_number",
                     "hazmat_sequence_number")
             .distinct())
    lanes = _keyed(header).select(KEY, "foreign_port_of_lading", "port_of_unlading").distinct()
    joined = skew_join(items, lanes, [KEY], "inner", hot_keys(items, [KEY]))
    group = ["hazmat_class", "foreign_port_of_lading", "port_of_unlading"]
    return joined.groupBy(*group).agg(F.count(F.lit(1)).alias("items"), F.countDistinct(KEY).alias("bills"))


def current_shipments(header: DataFrame) -> DataFrame:
    """One published header per bill as it finally stands, so that no weight counts twice.

    A bill with a row that is exactly ``Deleted`` is withdrawn. Of any other bill the ``Amended``
    rows stand if there are some, else all. ``standing_versions`` says how many different rows stand; the
    other columns are those of the greatest of them. Repeated rows change nothing.
    """
    versions = clean_header(header).distinct()
    row, status = F.struct(*versions.columns), F.col("record_status_indicator")
    bills = versions.groupBy(KEY).agg(
        F.count_if(status == "Deleted").alias("deleted"), F.count_if(status == "Amended").alias("amended"),
        F.count("*").alias("all"), F.max(F.when(status == "Amended", row)).alias("amendment"), F.max(row).alias("any"))
    stands = F.col("amended") > 0
    return (bills.where("deleted = 0")
            .select(F.when(stands, F.col("amendment")).otherwise(F.col("any")).alias("row"),
                    F.when(stands, F.col("amended")).otherwise(F.col("all")).alias("standing_versions"))
            .select("row.*", "standing_versions"))


def container_contents(container: DataFrame, cargodesc: DataFrame, tariff: DataFrame, hazmat: DataFrame,
                       marksnumbers: DataFrame) -> DataFrame:
    """One record per bill and container: goods, pieces, tariff codes, dangerous goods, seals and markings.

    The tables are stacked, never joined, so rows of one don't multiply those of another. Each list
    holds the distinct texts in code-point order. Pieces are summed over distinct cargo lines.
    """
    box = [KEY, "container_number"]
    sources = {"goods": (cargodesc, ["description_text"]), "hs_codes": (tariff, ["harmonized_number"]),
               "hazmat_codes": (hazmat, ["hazmat_code"]), "seals": (container, ["seal_number_1", "seal_number_2"]),
               "marks": (marksnumbers, [f"marks_and_numbers_{i}" for i in range(1, 9)])}
    # A row without any text still says that its container exists.
    texts = [df.select(*box, F.lit(kind).alias("kind"), F.explode(F.array(F.lit(None).cast("string"), *columns)).alias("value"))
             for kind, (df, columns) in sources.items()]
    lines = cargodesc.distinct().groupBy(*box).agg(F.sum("piece_count").alias("pieces"))
    rows = reduce(DataFrame.unionByName, texts).withColumn("value", F.when(F.col("value") != "", F.col("value"))).distinct()
    rows = rows.unionByName(lines, allowMissingColumns=True).where(F.col(KEY).isNotNull() & F.col("container_number").isNotNull())

    def values(kind: str) -> F.Column:
        return F.array_sort(F.collect_list(F.when(F.col("kind") == kind, F.col("value")))).alias(kind)

    return rows.groupBy(*box).agg(values("goods"), F.coalesce(F.sum("pieces"), F.lit(0)).alias("pieces"),
                                  *[values(k) for k in sources if k != "goods"])
