"""Per-bill facts and party keys shared by the lead-generation reports.

A *bill* is a non-NULL ``identifier``. Its weight is the sum of its header
weights in kilograms over all its header rows (repeats and amended versions
each count), NULL when it has none; its month is the 'yyyy-MM' of its earliest
actual arrival, NULL when none. Party names are compared by
:func:`harborline.functions.text.name_key`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harborline.functions.dates import year_month
from harborline.functions.text import name_key
from harborline.functions.units import kilograms
from harborline.operators.joins import hot_keys, skew_join

KEY = "identifier"


def bill_facts(header: DataFrame) -> DataFrame:
    """One row per bill in the header: ``identifier``, ``weight``, ``arrival_date_year_month``, ``year``."""
    return (header.where(F.col(KEY).isNotNull())
            .groupBy(KEY)
            .agg(F.sum(kilograms("weight", "weight_unit")).alias("weight"),
                 F.min("actual_arrival_date").alias("_first_arrival"))
            .select(KEY, "weight", year_month("_first_arrival").alias("arrival_date_year_month"),
                    F.year("_first_arrival").alias("year")))


def party_keys(parties: DataFrame, name_col: str, key_name: str) -> DataFrame:
    """Distinct (identifier, party key) pairs of a party table, keyed rows with a usable name only."""
    return (parties.select(KEY, name_key(name_col).alias(key_name))
            .where(F.col(KEY).isNotNull() & F.col(key_name).isNotNull())
            .distinct())


def consignee_keys(consignee: DataFrame) -> DataFrame:
    """Distinct (identifier, ``consignee_key``) pairs."""
    return party_keys(consignee, "consignee_name", "consignee_key")


def shipper_keys(shipper: DataFrame) -> DataFrame:
    """Distinct (identifier, ``shipper_key``) pairs; the shipper's name is ``notify_party_name``."""
    return party_keys(shipper, "notify_party_name", "shipper_key")


def bill_container_counts(container: DataFrame) -> DataFrame:
    """Distinct non-NULL container numbers per bill: ``identifier``, ``containers``."""
    return (container.select(KEY, "container_number")
            .where(F.col(KEY).isNotNull() & F.col("container_number").isNotNull())
            .distinct()
            .groupBy(KEY).agg(F.count(F.lit(1)).alias("containers")))


def bill_pairs(shipper: DataFrame, consignee: DataFrame) -> DataFrame:
    """Distinct (identifier, shipper_key, consignee_key) for every shipper and consignee of a bill.

    A bill yields the product of its shipper and consignee keys; a bill with a
    very large number of consignee keys is split over several tasks.
    """
    consignees = consignee_keys(consignee)
    return skew_join(consignees, shipper_keys(shipper), [KEY], "inner", hot_keys(consignees, [KEY]))
