"""Scores importers by how likely they are to become clients, learned from the customer book."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harborline.functions.text import name_key, trimmed_or_null
from harborline.operators.bills import KEY, bill_facts, consignee_keys
from harborline.session import work_path

#: Account status of a company that is a client now.
CLIENT = "Client"
#: Importers whose smallest shipment key is divisible by this are held out of learning.
HELD_OUT = 5


def client_keys(accounts: DataFrame) -> DataFrame:
    """The distinct name keys (``consignee_key``) of companies with an account that is exactly a client's."""
    return (accounts.where(F.col("account_status") == CLIENT).select(name_key("company_name").alias("consignee_key"))
            .where(F.col("consignee_key").isNotNull()).distinct())


def _places(consignee: DataFrame) -> DataFrame:
    """(consignee_key, trait) for every state, city and postal area that an importer receives at."""
    def trait(name: str, value: F.Column) -> F.Column:
        return F.concat(F.lit(f"{name} "), value)

    places = [trait("state", F.upper(trimmed_or_null("state_province"))), trait("city", F.upper(trimmed_or_null("city"))),
              trait("area", F.substring(trimmed_or_null("zip_code"), 1, 1)), trait("country", F.upper(trimmed_or_null("country_code")))]
    return (consignee.where(F.col(KEY).isNotNull())
            .select(name_key("consignee_name").alias("consignee_key"), F.explode(F.array(*places)).alias("trait"))
            .where(F.col("consignee_key").isNotNull() & F.col("trait").isNotNull()).distinct())


def _shipments(header: DataFrame, consignee: DataFrame) -> DataFrame:
    """(consignee_key, trait) for the size of an importer's business, in powers of four."""
    totals = (consignee_keys(consignee).join(bill_facts(header), KEY, "left").groupBy("consignee_key")
              .agg(F.count("*").alias("bills"), F.sum("weight").alias("weight")))
    size = [F.concat(F.lit(f"{c} "), F.floor(F.log(4.0, F.col(c) + 1)).cast("string")) for c in ("bills", "weight")]
    return totals.select("consignee_key", F.explode(F.array(*size)).alias("trait")).where(F.col("trait").isNotNull())


def lead_scores(header: DataFrame, consignee: DataFrame, accounts: DataFrame, num_features: int = 1 << 14,
                penalty: float = 0.02) -> DataFrame:
    """Score every importer from 0 to 1: the higher, the more it resembles the clients.

    An importer is a name key of the consignee table. Its traits are the places it receives at
    and how much it ships; the customer book gives only the labels. Those of held-out importers
    (smallest shipment key divisible by :data:`HELD_OUT`) play no part in learning. Logistic
    regression over hashed traits learns from all others, in passes over the distributed table.
    Without a client or without any other importer to learn from, every score is the share of clients.
    """
    spark = consignee.sparkSession
    importers = consignee_keys(consignee).groupBy("consignee_key").agg(F.min(KEY).alias("_first"))
    traits = (_places(consignee).unionByName(_shipments(header, consignee))
              .groupBy("consignee_key").agg(F.array_sort(F.collect_list("trait")).alias("_traits")))
    labelled = (importers.join(client_keys(accounts).withColumn("is_client", F.lit(True)), "consignee_key", "left")
                .join(traits, "consignee_key", "left")
                .select("consignee_key", "_first", F.coalesce("is_client", F.lit(False)).alias("is_client"),
                        F.coalesce("_traits", F.array().cast("array<string>")).alias("_traits")))
    path = work_path(spark, "importers")
    labelled.write.parquet(path)
    hashed = HashingTF(inputCol="_traits", outputCol="features", numFeatures=num_features, binary=True).transform(
        spark.read.parquet(path).withColumn("label", F.col("is_client").cast("double")))
    known = hashed.where(F.pmod("_first", F.lit(HELD_OUT)) != 0)
    clients, rows = known.agg(F.sum("label"), F.count("*")).first()
    if not clients or clients == rows:
        return hashed.select("consignee_key", "is_client", F.lit(float(clients or 0) / max(rows, 1)).alias("score"))
    # A saved model comes back without its training summary, which holds the session and can't be sent to executors.
    path = work_path(spark, "lead-model")
    LogisticRegression(regParam=penalty, maxIter=50, standardization=False).fit(known).save(path)
    model = LogisticRegressionModel.load(path)
    return model.transform(hashed).select("consignee_key", "is_client", vector_to_array("probability")[1].alias("score"))
