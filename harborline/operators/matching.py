"""Finds company names that differ by a few characters only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harborline.functions.text import match_key


def _segments(key: str, edits: int, shift: bool) -> F.Column:
    """The parts by which near names meet: (length of the name cut, number, text of the part).

    A name is cut into ``edits + 1`` parts of about equal length. ``edits`` changes can't touch all
    of them, so a near name holds one unchanged, moved by at most ``edits`` places. With ``shift``, all
    texts that a name within reach could have as such a part are listed.
    """
    parts = edits + 1
    length = F.length(key)
    cut_lengths = F.sequence(F.greatest(length - edits, F.lit(0)), length + edits) if shift else F.array(length)

    def of_length(n: F.Column) -> F.Column:
        def part(i: F.Column) -> F.Column:
            start, end = F.floor(n * i / parts).cast("int"), F.floor(n * (i + 1) / parts).cast("int")
            moves = F.sequence(F.lit(-edits), F.lit(edits)) if shift else F.array(F.lit(0))
            places = F.filter(F.transform(moves, lambda m: start + m), lambda s: (s >= 0) & (s + end - start <= length))
            return F.transform(places, lambda s: F.struct(
                n.alias("length"), i.alias("number"), F.substring(F.col(key), s + 1, end - start).alias("text")))

        return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(edits)), part))

    return F.array_distinct(F.flatten(F.transform(cut_lengths, of_length)))


def client_name_matches(consignee: DataFrame, accounts: DataFrame, edits: int = 2) -> DataFrame:
    """All pairs of an account's and an importer's name that are at most ``edits`` characters apart.

    Names are compared by their letters and digits in upper case. An edit inserts, deletes or replaces one
    character. Only names that share a part of equal text are compared, which misses no pair.
    """
    account = accounts.select(match_key("company_name").alias("account_key")).where("account_key IS NOT NULL").distinct()
    importer = (consignee.where("identifier IS NOT NULL").select(match_key("consignee_name").alias("consignee_key"))
                .where("consignee_key IS NOT NULL").distinct())
    pairs = (account.withColumn("part", F.explode(_segments("account_key", edits, shift=True)))
             .join(importer.withColumn("part", F.explode(_segments("consignee_key", edits, shift=False))), "part")
             .where(F.abs(F.length("account_key") - F.length("consignee_key")) <= edits)
             .withColumn("edits", F.levenshtein("account_key", "consignee_key", edits)).where("edits >= 0"))
    return pairs.select("account_key", "consignee_key", "edits").distinct()
