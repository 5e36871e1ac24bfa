"""Personal data, and the words that give it away.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers. Then
information theory decides which words disclose them: a word reveals an
entity as far as the entity's information content, -log p(entity), is explained by
the word, log p(entity | word) / p(entity). Both are estimated from the whole corpus.
Words beyond the threshold become spans too, to be removed or generalised with
:func:`harborline.llm.spans.redact`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harborline.llm import spans
from harborline.llm.spans import Rule
from harborline.session import work_path


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the digits pass the Luhn check: from the right, every second one counts double."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i + 1, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when(i % 2 == 0, twice - F.when(twice > 9, 9).otherwise(0)).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _card(value: Column) -> Column:
    return F.when(F.length(_digits(value)).between(14, 19), _luhn(_digits(value))).otherwise(False)


# A match may start where the one before ended (\G) or at the start of a run of its
# characters: tries from within a run can't succeed and would take quadratic time.
BASE = (
    Rule("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", needs="@"),
    Rule("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         accept=lambda v: F.regexp_like(v, F.lit(r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"))),
    Rule("card", r"[0-9](?:[\x20-]?[0-9])++", accept=_card),
    Rule("phone", r"\+[0-9][\x20().0-9-]+[0-9]", accept=lambda v: F.length(_digits(v)).between(10, 15), needs="+"),
)
#: The kind of the words that disclose an entity.
TERM = "term"
#: Weight of the entity's overall frequency when p(entity | word) is estimated, in texts for each word that
#: stands near the entity: the more words are tried, the more a word must stand out from chance.
PRIOR = 0.03
#: Hash values that words are told apart by before they are compared themselves; every task holds those of the candidates.
BINS = 1 << 20


def _words(text: Column, pattern: str = r"\p{L}{2,}") -> Column:
    """The different matches of a pattern, in lower case."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.lower))


def _bin(term: Column) -> Column:
    return F.pmod(F.xxhash64(term), F.lit(BINS))


def _entities(text: Column, found: Column) -> Column:
    """The different entities that the spans stand for, however they are written."""
    def name(span: Column) -> Column:
        value = F.substring(text, span["start"] + 1, span["end"] - span["start"])
        return F.concat(span["kind"], F.lit(":"), F.when(span["kind"] == "email", F.lower(value))
                        .when(span["kind"] == "ip", value).otherwise(_digits(value)))

    return F.array_distinct(F.transform(found, name))


def _share(together: Column, n: Column, tried: Column, chance: Column) -> Column:
    """p(entity | term): the share of the term's texts that hold the entity, smoothed towards p(entity)."""
    return (together + PRIOR * tried * chance) / (n + PRIOR * tried)


def _explains(given: Column, chance: Column, threshold: float) -> Column:
    """Whether the information on an entity gained by a term reaches the share ``threshold`` of all there is."""
    return (chance < 1) & (F.log(given / chance) >= -threshold * F.log(chance))


def _candidates(named: DataFrame, texts: int, threshold: float) -> DataFrame:
    """The terms (entity, term, together, tried, chance) that disclose an entity unless other texts hold them.

    ``named`` has one row (doc, entities, words, terms, plain) per different text with an entity: all its
    ``words``, those outside its entities, and those too short to disclose anything unless written as a name.
    """
    spark = named.sparkSession
    entities = named.select("doc", F.explode("entities").alias("entity"))
    # Entities that stand in the same texts share all their figures and are counted once.
    same = entities.groupBy("entity").agg(F.count("*").alias("mentions"), F.bit_xor("doc").alias("_a"),
                                          F.bit_xor(F.xxhash64("doc")).alias("_b"))
    groups = entities.join(same, "entity").select("doc", "mentions", F.struct("mentions", "_a", "_b").alias("entity")).distinct()
    path = work_path(spark, "together")
    (named.select("doc", F.array_except("terms", "plain").alias("terms")).join(groups, "doc")
     .select("entity", "mentions", F.explode("terms").alias("term"))
     .groupBy("entity", "mentions", "term").agg(F.count("*").alias("together")).write.parquet(path))
    together = spark.read.parquet(path)
    tried = together.groupBy("entity").agg(F.count("*").alias("tried"))
    rows = together.join(tried, "entity").withColumn("chance", F.col("mentions") / F.lit(float(texts)))
    most = _share(F.col("together"), F.col("together"), F.col("tried"), F.col("chance"))
    # A word stands in no fewer texts than in these, which already rules out the common ones.
    seen = named.select(F.explode("words").alias("term")).groupBy("term").agg(F.count("*").alias("seen"))
    least = _share(F.col("together"), F.coalesce("seen", "together"), F.col("tried"), F.col("chance"))
    return (rows.where(_explains(most, F.col("chance"), threshold)).join(seen, "term", "left")
            .where(_explains(least, F.col("chance"), threshold)).drop("mentions", "seen"))


def find(documents: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = 0.9) -> DataFrame:
    """The key and ``found``, the spans of personal data, of every document.

    A word that shares documents with an entity becomes a ``term`` span, in every
    document that holds it, where it explains at least ``threshold`` of the entity's
    information content. Equal texts are one piece of evidence, and a word of a long text needs
    more texts as evidence than one of a short text. Null texts count as
    empty; rows with repeated or null keys are treated like any other.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.withColumn("doc", F.xxhash64("text"))
    body, found = F.col("text"), F.col("found")
    base = spans.together([spans.find(body, r, i) for i, r in enumerate(BASE)])

    path = work_path(spark, "personal")
    rest = spans.redact(body, F.transform(found, lambda s: s.withField("kind", F.lit(""))))
    (rows.withColumn("found", base).where(F.size("found") > 0)
     .select("doc", _entities(body, found).alias("entities"), _words(body).alias("words"), _words(rest).alias("terms"),
             _words(rest, r"(?<!\p{L})\p{Ll}{2}(?!\p{L})").alias("plain")).write.parquet(path))
    named = spark.read.parquet(path).dropDuplicates(["doc"])
    texts = rows.select("doc").distinct().count()
    path = work_path(spark, "candidates")
    _candidates(named, texts, threshold).write.parquet(path)
    candidates = spark.read.parquet(path)

    # Only words that may disclose something are looked up in the other texts. Most others are
    # dropped where they are read, by their hash values, so that few have to be exchanged.
    path = work_path(spark, "places")
    bins = F.broadcast(candidates.select(_bin(F.col("term")).alias("bin")).distinct())
    (rows.select("doc", F.explode(_words(body)).alias("term")).withColumn("bin", _bin(F.col("term")))
     .join(bins, "bin", "left_semi").drop("bin").join(candidates.select("term").distinct(), "term", "left_semi")
     .distinct().write.parquet(path))
    places = spark.read.parquet(path)
    counts = places.groupBy("term").agg(F.count("*").alias("n"))
    given = _share(F.col("together"), F.col("n"), F.col("tried"), F.col("chance"))
    disclosing = candidates.join(counts, "term").where(_explains(given, F.col("chance"), threshold)).select("term").distinct()
    path = work_path(spark, "terms")
    (places.join(disclosing, "term", "left_semi").groupBy("doc").agg(F.collect_list("term").alias("terms")).write.parquet(path))
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join("terms", "|"), F.lit(r")(?!\p{L})"))
    more = F.when(F.col("terms").isNotNull(), spans.find(body, Rule(TERM, ""), len(BASE), pattern)).otherwise(spans.none())
    return (rows.join(spark.read.parquet(path), "doc", "left")
            .select(F.col("key").alias(key), spans.together([base, more]).alias("found")))
