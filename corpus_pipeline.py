"""Prepares a document table for training: filters, removes near copies and secrets, and packs.

Each stage works on what the one before kept. All but the last return documents.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harborline.llm import language_id, near_texts, packing, quality, secret_scan, spans
from harborline.session import work_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, learned from the label table, scores at 0.7 or more.

    Null texts count as empty; like all texts that share nothing with a labelled one they score 0.5 and go.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return docs.where(quality.scorer(spark, quality.fit(docs, labels))("text") >= 0.7)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that is told with a score of at least 0.5.

    Texts that are null, empty or without letters have none and go. Repeated rows stay or go together.
    """
    predict = language_id.predictor(spark, language_id.fit(docs))
    found = predict("text")
    return docs.where((found["lang"] != language_id.UNDETERMINED) & (found["score"] >= 0.5))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies: the one with the smallest id, and of rows that share it only one.

    Ids may repeat or be missing, so rows are numbered; written, the numbers stay the same in both uses.
    Texts that are null or without words resemble nothing and stay.
    """
    path = work_path(spark, "numbered")
    docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")).write.parquet(path)
    rows = spark.read.parquet(path)
    place = F.struct(F.col("doc.doc_id").isNull().alias("missing"), "doc.doc_id", "row")
    kept = near_texts.join_similar(rows.select(place.alias("place"), "doc.text"), key="place").where("kept")
    return rows.join(kept.select("place.row"), "row", "left_semi").select("doc.*")


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with each secret in their texts replaced by its kind in brackets.

    Null texts stay null. A column ``n_chars``, if there is one, gets the new lengths.
    """
    others = F.struct(*[c for c in docs.columns if c != "text"])
    found = secret_scan.scan(docs.select(others.alias("doc"), "text"))
    found = found.select("doc", spans.redact(F.col("text"), F.col("secrets")).alias("text"))
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return found.select(*[new[c].alias(c) if c in new else F.col("doc")[c].alias(c) for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents' tokens in training sequences of 1024; null and empty texts are an end mark alone."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), end_id=2, size=1024)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_good),
    ("language ID", keep_known_languages),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("secret scans", hide_secrets),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the document table; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        path = work_path(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
