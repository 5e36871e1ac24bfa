"""Ready-made jobs over the text and vector tables: one function of (spark, table folder) each.

Every job runs its operator over a whole table and turns the operator's output
into a compact result that can be compared between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harborline.llm import alignment, byte_pairs, html_text, language_id, near_texts, near_vectors, neighbours, packing, personal_data, quality, sample_pages, secret_scan, spans


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _tokenizer(file: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def encode_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document to token ids and decode them again; digests of both."""
    code = byte_pairs.codec(spark, _tokenizer("byte_bpe_multi_50k.tiktoken"))
    coded = _table(spark, sf_dir, "documents").select("doc_id", code("text").alias("_")).select("doc_id", "_.*")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def _held_out() -> Column:
    """Every fourth document, chosen by its id, is kept from learning."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def identify_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from the documents not held out."""
    documents = _table(spark, sf_dir, "documents")
    predict = language_id.predictor(spark, language_id.fit(documents.where(~_held_out())))
    return (documents.select("doc_id", _held_out().alias("held_out"), predict("text").alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")))


def score_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labels not held out."""
    documents, labels = _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels")
    score = quality.scorer(spark, quality.fit(documents, labels.where(~_held_out())))
    return (documents.select("doc_id", _held_out().alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 1024 tokens."""
    return packing.pack(_table(spark, sf_dir, "documents"), _tokenizer("byte_bpe_50k.tiktoken"), end_id=2, size=1024)


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector among all others."""
    vectors = _table(spark, sf_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10)


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Vectors of one label linked by a cosine of 0.93 or more, and their components."""
    return near_vectors.near_duplicates(_table(spark, sf_dir, "embeddings"), least=0.93)


def _span_digests(found: DataFrame, column: str, base: list[str]) -> DataFrame:
    """Counts of the base kinds, a digest of their spans and the list of all spans."""
    of_base = spans.of_kinds(F.col(column), base)
    counts = [F.size(spans.of_kinds(F.col(column), [kind])).cast("long").alias(f"n_{kind}") for kind in base]
    return found.select("doc_id", *counts, F.sha2(spans.listing(of_base), 256).alias("base_sha256"),
                        spans.listing(F.col(column)).alias("spans"))


def find_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passwords, keys and tokens in every document."""
    found = secret_scan.scan(_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return _span_digests(found.select("doc_id", "secrets"), "secrets", [r.kind for r in secret_scan.BASE])


def find_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data, and words that disclose it, in every document."""
    found = personal_data.find(_table(spark, sf_dir, "documents"))
    return _span_digests(found, "found", [r.kind for r in personal_data.BASE])


def join_similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents linked by a Jaccard similarity of 0.8 or more of their word five-grams."""
    return near_texts.join_similar(_table(spark, sf_dir, "documents"), least=0.8, words=5)


def align_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two tokenizers meet in every document, and how often the corpus links them so."""
    found = alignment.align(_table(spark, sf_dir, "documents"), _tokenizer("byte_bpe_50k.json"),
                            _tokenizer("piece_bpe_32k.model"), digest=True)
    return found.withColumnRenamed("groups", "groups_sha256")


def extract_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page, by a model learned from labelled example pages."""
    extract = html_text.extractor(spark, html_text.fit(sample_pages.labelled_pages()))
    return (_table(spark, sf_dir, "pages").select("page_id", "url", extract("html").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
