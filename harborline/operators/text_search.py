"""Search-oriented views of cargo text, markings and notify parties."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harborline.functions.text import contains_word, trimmed_or_null

KEY = "identifier"


def description_term_counts(cargodesc: DataFrame) -> DataFrame:
    """Every word of the cargo descriptions with its occurrences and distinct bills.

    Words are maximal runs of Unicode letters, upper-cased. Occurrences are
    counted per (word, bill) first, so the common words combine map-side and
    the distinct-bill count needs no second pass over raw rows.
    """
    words = cargodesc.select(
        KEY, F.explode(F.split(F.col("description_text"), r"[^\p{L}]+")).alias("_w"))
    words = words.where(F.col("_w") != "").select(KEY, F.upper("_w").alias("term"))
    per_bill = words.groupBy("term", KEY).agg(F.count(F.lit(1)).alias("_n"))
    return per_bill.groupBy("term").agg(F.sum("_n").cast("bigint").alias("occurrences"),
                                        F.count(KEY).alias("bills"))


#: Words searched for by default: goods a logistics firm prospects for.
DEFAULT_TERMS = ("BATTERIES", "TILES", "SOFAS", "LITHIUM")


def cargo_keyword_search(cargodesc: DataFrame, terms: Sequence[str] = DEFAULT_TERMS) -> DataFrame:
    """Distinct (term, bill) pairs where a cargo description holds the term as a whole word.

    One compiled pattern per term is evaluated on each row; nothing per row
    leaves the JVM.
    """
    hits = F.array(*[F.when(contains_word("description_text", t), F.lit(t.upper())) for t in terms])
    return (cargodesc.where(F.col(KEY).isNotNull())
            .select(F.explode(hits).alias("term"), KEY)
            .where(F.col("term").isNotNull())
            .distinct())


def _unpivot(df: DataFrame, cols: Sequence[str], pos_name: str, value_name: str, keep: Sequence[str],
             clean=None) -> DataFrame:
    """One row per non-NULL value of ``cols``: the kept columns, the 1-based position and the value."""
    slots = F.array(*[F.struct(F.lit(i + 1).alias(pos_name),
                               (clean(F.col(c)) if clean else F.col(c)).alias(value_name))
                      for i, c in enumerate(cols)])
    return (df.select(*keep, F.inline(slots)).where(F.col(value_name).isNotNull()))


def secondary_notify_unpivot(header: DataFrame) -> DataFrame:
    """Distinct (bill, slot, party code) from the ten secondary notify party columns."""
    cols = [f"secondary_notify_party_{i}" for i in range(1, 11)]
    return (_unpivot(header.where(F.col(KEY).isNotNull()), cols, "slot", "party_code", [KEY])
            .distinct())


def marks_unpivot(marksnumbers: DataFrame) -> DataFrame:
    """Distinct (bill, container, position, trimmed mark) from the eight marking columns."""
    cols = [f"marks_and_numbers_{i}" for i in range(1, 9)]
    return (_unpivot(marksnumbers.where(F.col(KEY).isNotNull()), cols, "position", "mark",
                     [KEY, "container_number"], clean=trimmed_or_null)
            .distinct())
