"""Conversations rebuilt from the quotations in their messages.

Messages quote what they answer in lines that start with ``>``, once per level.
Quoted passages are normalised, so line breaks don't matter, hashed and looked up among
those that messages say themselves, which tells what each message replies to. Where
several messages say the same, what they quote themselves and their time decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harborline.operators.components import component_labels
from harborline.session import work_path

_MARKS = r"^((?:[ \t]*>)*)"
#: Spans of time into which the messages that share a passage are dealt.
BLOCKS = 256


def _lines(text: Column) -> Column:
    """(level, said) of each line: the number of quotation marks before it, and the rest."""
    return F.transform(F.split(text, r"\r?\n"), lambda line: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 1), r"[^>]", "")).alias("level"),
        F.regexp_replace(line, _MARKS + r" ?", "").alias("said")))


def _normal(line: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(line), r"[\s\p{Punct}]+", " "))


def _passages(rows: DataFrame) -> DataFrame:
    """What each message says (level 0) and quotes: whole levels, sentences and lines, as hashes.

    Each stands once by itself and, if the level below it is quoted too, once together with that.
    """
    def whole(level: Column) -> Column:
        # Sentences end at blank lines and where another level comes between.
        return F.array_join(F.transform("lines", lambda line: F.when(
            (line["level"] == level) & (F.trim(line["said"]) != ""), line["said"]).otherwise(".")), " ")

    level = F.col("level")
    own = F.transform(F.filter("lines", lambda line: line["level"] == level), lambda line: line["said"])
    parts = F.concat(F.array("whole"), own, F.split("whole", r"[.!?\u2026\u3002\uff01\uff1f]+"))
    below = _normal(whole(level + 1))
    return (rows.select("id", "mailbox", "sent", "lines", F.explode(F.array_distinct(F.transform(
                "lines", lambda line: line["level"]))).alias("level"))
            .withColumn("whole", whole(level))
            .select("id", "mailbox", "sent", "level", F.when(below != "", F.xxhash64(below)).alias("below"),
                    F.explode(F.array_distinct(F.transform(parts, _normal))).alias("said")).where(F.col("said") != "")
            .select("id", "sent", "level", F.length("said").alias("size"), F.explode(F.array_compact(F.array(
                F.struct(F.lit(False).alias("context"), F.xxhash64("mailbox", "said").alias("passage")),
                F.when(F.col("below").isNotNull(), F.struct(F.lit(True).alias("context"), F.xxhash64(
                    "mailbox", "said", "below").alias("passage")))))).alias("_"))
            .select("id", "sent", "level", "size", "_.*"))


def _latest_before(passages: DataFrame) -> DataFrame:
    """The quoted passages with ``source``, the last message (sent, id) before that said the same.

    The messages of one passage are dealt into blocks of time, so a common one spreads over tasks.
    """
    spark = passages.sparkSession
    path = work_path(spark, "passages")
    passages.write.parquet(path)
    passages = spark.read.parquet(path)
    time = F.col("sent").try_cast("timestamp").cast("double")
    first, last = passages.select(F.min(time), F.max(time)).first()
    block = F.width_bucket(time, F.lit(first), F.lit(last), F.lit(BLOCKS)) if first != last else F.lit(0)
    passages = passages.withColumn("block", F.coalesce(block, F.lit(0)))
    own = F.when(F.col("level") == 0, F.struct("sent", "id"))
    blocks = passages.groupBy("passage", "block").agg(F.max(own).alias("last"), F.max("level").alias("level"))
    before = Window.partitionBy("passage").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (blocks.withColumn("earlier", F.max("last").over(before))
               .where((F.col("level") > 0) & F.col("earlier").isNotNull()).select("passage", "block", "earlier"))
    # Quotations come before what is said at the same time.
    within = (Window.partitionBy("passage", "block").orderBy("sent", F.col("level") == 0)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (passages.withColumn("within", F.max(own).over(within)).where(F.col("level") > 0)
            .join(earlier, ["passage", "block"], "left").withColumn("source", F.coalesce("within", "earlier"))
            .where(F.col("source").isNotNull()))


def rebuild(messages: DataFrame, key: str = "message_id", mailbox: str = "mailbox", sent: str = "sent",
            role: str = "role", text: str = "text") -> DataFrame:
    """Conversations in reply order, without quotations.

    Returns for every message: conversation_id (the smallest key among the messages
    joined by replies), the key, reply_to (null if it quotes nothing that an earlier
    message of its mailbox says), sent, role and text without quoted lines. Rows are
    sorted by conversation and time, so each message stands after the one it answers.

    A quotation belongs to the last message before it that said the same. Of several, the
    least nested decides, then one whose message also quotes the same, then the longest. Null texts count as empty. Messages with a
    null key, mailbox or time answer nothing; rows that repeat a key are one message.
    """
    spark = messages.sparkSession
    rows = messages.select(F.col(key).alias("id"), F.col(mailbox).alias("mailbox"), F.col(sent).alias("sent"),
                           F.col(role).alias("role"), _lines(F.coalesce(F.col(text), F.lit(""))).alias("lines"))
    known = rows.where(F.col("id").isNotNull() & F.col("mailbox").isNotNull() & F.col("sent").isNotNull())
    found = _latest_before(_passages(known)).where(F.col("source.id") != F.col("id"))
    path = work_path(spark, "replies")
    found.groupBy("id").agg(F.max_by("source.id", F.struct(
        -F.col("level"), "context", "size", "source")).alias("reply_to")).write.parquet(path)
    replies = spark.read.parquet(path)
    joined = component_labels(replies.select(F.col("id").alias("src"), F.col("reply_to").alias("dst")))
    own = F.regexp_replace(F.array_join(F.transform(F.filter("lines", lambda line: line["level"] == 0),
                                                    lambda line: line["said"]), "\n"), r"^\s+|\s+$", "")
    return (rows.select("id", "sent", "role", own.alias("text")).join(replies, "id", "left")
            .join(joined.withColumnRenamed("node", "id"), "id", "left")
            .select(F.coalesce("component", "id").alias("conversation_id"), F.col("id").alias(key), "reply_to", "sent",
                    "role", "text")
            .orderBy("conversation_id", "sent", key))
