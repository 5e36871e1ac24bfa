"""Models learned from the manifests with Spark ML.

Both models use hashed features, so no vocabulary has to be collected to the
driver, and train with distributed aggregations over the whole training set.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import FeatureHasher, HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.regression import LinearRegression
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harborline.functions.text import hs_chapter
from harborline.operators.bills import KEY

#: Rows whose bill number ends in this digit are held out of training, so a
#: model can be evaluated on bills it never saw.
HOLDOUT_DIGIT = 0


def is_holdout(key: str = KEY) -> F.Column:
    """True for rows of held-out bills (identifier ending in :data:`HOLDOUT_DIGIT`)."""
    return F.pmod(F.col(key), F.lit(10)) == F.lit(HOLDOUT_DIGIT)


def cargo_chapter_labels(tariff: DataFrame) -> DataFrame:
    """HS chapter of each cargo line (identifier, sequence number) from its tariff lines.

    With several chapters the most frequent wins, ties going to the smallest.
    """
    per_chapter = (tariff.where(F.col(KEY).isNotNull())
                   .select(KEY, "description_sequence_number", hs_chapter("harmonized_number").alias("chapter"))
                   .where(F.col("chapter").isNotNull())
                   .groupBy(KEY, "description_sequence_number", "chapter").agg(F.count(F.lit(1)).alias("n")))
    best = per_chapter.groupBy(KEY, "description_sequence_number").agg(
        F.max(F.struct("n", (-F.col("chapter").cast("int")).alias("neg"), "chapter")).alias("best"))
    return best.select(KEY, "description_sequence_number", F.col("best.chapter").alias("label_chapter"))


def hs_chapter_from_description(cargodesc: DataFrame, tariff: DataFrame, num_features: int = 1 << 16) -> DataFrame:
    """Learn the HS chapter of a cargo line from its description and predict it for every line.

    Training rows are the labelled lines of bills outside the hold-out; the
    model is multinomial Naive Bayes over hashed word counts (letters and digits
    runs, lower-cased). Every keyed line with a description gets a prediction,
    always a chapter seen in training. The model holds one weight per
    (chapter, hashed feature), about 100 x 65536 doubles, a size fixed by
    ``num_features`` and not by the data, and it is broadcast for scoring.
    """
    lines = cargodesc.where(F.col(KEY).isNotNull() & F.col("description_text").isNotNull()
                            & (F.col("description_text") != F.lit("")))
    labelled = lines.join(cargo_chapter_labels(tariff), [KEY, "description_sequence_number"], "left")
    train = labelled.where(F.col("label_chapter").isNotNull() & ~is_holdout())
    indexer = StringIndexer(inputCol="label_chapter", outputCol="label")
    tokens = RegexTokenizer(inputCol="description_text", outputCol="_tokens", pattern=r"[^\p{L}\p{Nd}]+",
                            toLowercase=True)
    tf = HashingTF(inputCol="_tokens", outputCol="features", numFeatures=num_features)
    nb = NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=1.0)
    model = Pipeline(stages=[indexer, tokens, tf, nb]).fit(train)
    labels = model.stages[0].labels
    to_chapter = IndexToString(inputCol="prediction", outputCol="predicted_chapter", labels=labels)
    scorer = PipelineModel(stages=model.stages[1:])
    scored = to_chapter.transform(scorer.transform(lines))
    return scored.select(KEY, "description_sequence_number", "description_text", "predicted_chapter")


def delay_training_rows(header: DataFrame) -> DataFrame:
    """One row per distinct bill arrival with both dates: features and the delay in days."""
    return (header.where(F.col(KEY).isNotNull() & F.col("estimated_arrival_date").isNotNull())
            .select(KEY, "carrier_code", "vessel_name", "port_of_unlading", "foreign_port_of_lading",
                    "estimated_arrival_date", "actual_arrival_date")
            .distinct()
            .withColumns({"est_month": F.month("estimated_arrival_date").cast("double"),
                          "est_weekday": F.dayofweek("estimated_arrival_date").cast("double"),
                          "delay_days": F.datediff("actual_arrival_date", "estimated_arrival_date")
                          .cast("double")}))


def arrival_delay_model(header: DataFrame, num_features: int = 1 << 16) -> DataFrame:
    """Learn a bill's arrival delay from carrier, vessel, ports and estimated arrival.

    Categorical inputs and calendar features are hashed into one sparse vector
    and fitted with regularized linear regression under Huber loss (delays
    are heavy-tailed: some bills arrive months late) on bills outside the
    hold-out with a known delay. Returns every bill arrival with its actual
    delay (NULL when not yet arrived), the predicted delay and whether the bill
    was held out.
    """
    rows = delay_training_rows(header)
    hasher = FeatureHasher(inputCols=["carrier_code", "vessel_name", "port_of_unlading",
                                      "foreign_port_of_lading", "est_month", "est_weekday"],
                           outputCol="features", numFeatures=num_features,
                           categoricalCols=["est_month", "est_weekday"])
    train = hasher.transform(rows.where(F.col("delay_days").isNotNull() & ~is_holdout()))
    lr = LinearRegression(featuresCol="features", labelCol="delay_days", loss="huber", epsilon=1.35,
                          regParam=0.01, elasticNetParam=0.0, maxIter=15)
    # Each optimizer iteration is a pass over the training set; keep it in
    # executor memory (spilling to disk) for the duration of the fit only.
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = lr.fit(train)
    finally:
        train.unpersist()
    scored = model.transform(hasher.transform(rows))
    return scored.select(KEY, "carrier_code", "port_of_unlading", "estimated_arrival_date",
                         "delay_days", F.col("prediction").alias("predicted_delay_days"),
                         is_holdout().alias("held_out"))
