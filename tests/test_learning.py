"""Learned models meet their quality bars on bills they were not trained on."""

from __future__ import annotations

from pyspark.sql import functions as F

from harborline import catalog
from harborline.operators.learning import cargo_chapter_labels, is_holdout
from harborline.sources.parquet import read_table


def test_hs_chapter_accuracy_on_held_out_bills(spark, medium):
    predicted = catalog.hs_chapter_from_description(spark, medium)
    labels = cargo_chapter_labels(read_table(spark, medium, "ams_tariff"))
    held = predicted.join(labels, ["identifier", "description_sequence_number"]).where(is_holdout())
    acc, n = held.agg(F.avg((F.col("predicted_chapter") == F.col("label_chapter")).cast("double")),
                      F.count(F.lit(1))).first()
    assert n > 100 and acc >= 0.8
    cargo = read_table(spark, medium, "ams_cargodesc")
    expected = cargo.where("identifier IS NOT NULL AND description_text IS NOT NULL AND description_text != ''").count()
    assert predicted.count() == expected
    assert predicted.where(~F.col("predicted_chapter").rlike("^[0-9]{2}$")).count() == 0


def test_delay_model_beats_the_mean_on_held_out_bills(spark, medium):
    scored = catalog.arrival_delay_model(spark, medium).where("delay_days IS NOT NULL")
    mean = scored.where("NOT held_out").agg(F.avg("delay_days")).first()[0]
    model_mae, mean_mae = scored.where("held_out").agg(
        F.avg(F.abs(F.col("delay_days") - F.col("predicted_delay_days"))),
        F.avg(F.abs(F.col("delay_days") - F.lit(mean)))).first()
    assert model_mae < mean_mae
