"""Groups the spelling variants of a vocabulary: words that are one edit apart.

A sorted list of words is a tree: neighbours share their longest common prefix. For
every word the list is scanned from the top; the rows of the edit matrix, of which a
band of three values suffices for one edit, are computed once for a shared prefix and
reused for all words below it, and a range is skipped as soon as its prefix is more than
one edit away.

To spread the scan, the vocabulary is dealt into lists. Two words one edit apart agree on
everything before the edit and everything after it, so they share at least half of the
shorter word at its start or at its end. Each word goes to the lists of its own halves, and
a list that is still long is dealt again by the halves of what its words don't share yet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harborline.llm.workers import ship
from harborline.session import work_path

#: Runs of Latin letters, as words are cut from text.
LETTERS = r"[A-Za-zÀ-ÿ]"
#: Words above which a list is dealt again.
LIST = 10_000
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(documents: DataFrame, key: str = "doc_id", text: str = "text", least: int = 7) -> DataFrame:
    """One row (key, ``word``) for each maximal run of at least ``least`` Latin letters, A to Z in lower case.

    Texts that are null, empty or without such runs give no row; a null key stays null.
    """
    runs = F.regexp_extract_all(F.col(text), F.lit(f"{LETTERS}{{{least},}}"), F.lit(0))
    return documents.select(F.col(key).alias(key), F.explode(runs).alias("word")).withColumn(
        "word", F.translate("word", _CAPITALS, _SMALL))


def _deal(lists: DataFrame) -> DataFrame:
    """Deals each row (list, rest, short) to the list of its first half and to that of its last half.

    ``rest`` is what the words of a list don't share yet and ``short`` the length of the shorter
    one of the pairs sought there; rests of the last halves are written backwards.
    """
    half = F.floor(F.col("short") / 2).cast("int")
    ways = F.array(F.struct(F.lit(">").alias("way"), F.col("rest").alias("text")),
                   F.struct(F.lit("<").alias("way"), F.reverse("rest").alias("text")))
    return lists.withColumn("half", half).withColumn("to", F.explode(ways)).select(
        F.concat("list", "to.way", F.substring(F.col("to.text"), F.lit(1), F.col("half"))).alias("list"),
        F.substring(F.col("to.text"), F.col("half") + 1, F.length("to.text")).alias("rest"),
        (F.col("short") - F.col("half")).alias("short"), "word", "n")


def _scan(rests: list[str], first: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (asked word, word of its list) that are exactly one edit apart.

    ``rests`` holds several sorted lists one after the other, ``first`` marks where each begins.
    """
    size = np.array([len(r) for r in rests])
    at = np.cumsum(size) - size
    codes = np.append(np.frombuffer("".join(rests).encode("utf-32-le"), "u4"), np.zeros(2, "u4"))
    begins = np.flatnonzero(first)
    ends = np.append(begins[1:], len(rests))
    mine = np.searchsorted(begins, asked, side="right") - 1
    # One state for each asked word and range of its list that may still hold a partner: the
    # edits between the range's prefix and the word's prefix of one letter less, equal length, one more.
    word, low, high = asked, begins[mine], ends[mine]
    less, same, more = np.full(len(word), 2), np.zeros(len(word), int), np.where(size[word] > 0, 1, 2)
    branch = first.copy()
    found = [(asked[:0], asked[:0])]
    depth = 0
    while len(word):
        gap = size[word] - size[low]
        edits = np.where(gap == 0, same, np.where(gap == 1, more, np.where(gap == -1, less, 2)))
        hit = (size[low] == depth) & (edits == 1)
        found.append((word[hit], low[hit]))
        # The next letter splits each range where neighbours differ in it.
        longer = size > depth
        letter = np.where(longer, codes[np.where(longer, at + depth, 0)], 0)
        branch[1:] |= letter[1:] != letter[:-1]
        starts = np.flatnonzero(branch)
        a, b = np.searchsorted(starts, low), np.searchsorted(starts, high)
        state = np.repeat(np.arange(len(word)), b - a)
        child = np.arange(len(state)) - np.repeat(np.cumsum(b - a) - (b - a), b - a) + a[state]
        low = starts[child]
        high = np.append(starts, len(rests))[child + 1]
        alive = longer[low]
        state, low, high = state[alive], low[alive], high[alive]
        word, less, same, more = word[state], less[state], same[state], more[state]
        new, mine, left = letter[low], at[word], size[word] - depth
        one_less = np.minimum(less + (codes[mine + max(depth - 1, 0)] != new), same + 1)
        equal = np.where(left >= 1, np.minimum(np.minimum(same + (codes[mine + np.minimum(depth, size[word])] != new),
                                                          more + 1), one_less + 1), 2)
        one_more = np.where(left >= 2, np.minimum(more + (codes[mine + np.minimum(depth + 1, size[word])] != new),
                                                  equal + 1), 2)
        less, same, more = one_less, equal, one_more
        alive = np.minimum(np.minimum(less, same), more) <= 1
        word, low, high, less, same, more = (x[alive] for x in (word, low, high, less, same, more))
        depth += 1
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Both directions of each near pair, from rows sorted by list and rest."""
    held = None

    def pairs(rows: pa.Table) -> pa.RecordBatch:
        names, rests = rows["list"].to_pylist(), rows["rest"].to_pylist()
        first = np.array([True, *(a != b for a, b in zip(names, names[1:], strict=False))])
        asked = np.flatnonzero(np.array([len(r) for r in rests]) == rows["short"].to_numpy())
        a, b = _scan(rests, first, asked)
        # A pair of equally long words is found from both sides, any other from the shorter one.
        once = np.array([len(rests[j]) for j in b], int) > rows["short"].to_numpy()[a]
        one, other = np.concatenate([a, b[once]]), np.concatenate([b, a[once]])
        word, n = rows["word"].combine_chunks(), rows["n"].combine_chunks()
        return pa.RecordBatch.from_arrays([word.take(pa.array(one)), word.take(pa.array(other)), n.take(pa.array(other))],
                                          ["word", "near", "near_n"])

    for batch in batches:
        rows = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch])
        names = rows["list"].to_pylist()
        last = names.index(names[-1]) if names else 0
        held = rows.slice(last)
        if last:
            yield pairs(rows.slice(0, last))
    if held is not None and held.num_rows:
        yield pairs(held)


def near_pairs(vocabulary: DataFrame) -> DataFrame:
    """All pairs (word, near, near_n), in both directions, of words one inserted, deleted or replaced letter apart.

    ``vocabulary`` has each word once, with its count n.
    """
    ship(vocabulary.sparkSession)
    # Pairs are sought by the length of their shorter word: a word may be that one or be one longer.
    length = F.length("word")
    lists = _deal(vocabulary.select("word", "n", F.col("word").alias("rest"), F.explode(F.array(length, length - 1)).alias("short"))
                  .withColumn("list", F.col("short").cast("string")))
    done = []
    while True:
        # Written, so that Spark knows its size: at most one name for every LIST rows.
        path = work_path(vocabulary.sparkSession, "long-lists")
        (lists.where("short > 1").groupBy("list").count().where(F.col("count") > LIST).select("list").write.parquet(path))
        long = vocabulary.sparkSession.read.parquet(path)
        if long.isEmpty():
            break
        done.append(lists.join(long, "list", "left_anti"))
        lists = _deal(lists.join(long, "list", "left_semi"))
    for part in done:
        lists = lists.unionByName(part)
    return (lists.repartition("list").sortWithinPartitions("list", "rest")
            .mapInArrow(_near_words, "word string, near string, near_n bigint").repartition("word").distinct())


def variants(found: DataFrame, least: int = 7, count: int = 2, times: int = 10) -> DataFrame:
    """Group the words of ``found`` (column ``word``, one row for each occurrence) by spelling.

    Words with at least ``least`` letters and ``count`` occurrences take part. Returns for each
    its count n, ``n_near`` (words one edit away), ``form`` (the most frequent of them, the first
    in code-point order among equals, if it is at least ``times`` as frequent; else null) with its
    count ``form_n``, and ``root``, where the forms of forms end. Null words are left out.
    """
    spark = found.sparkSession
    path = work_path(spark, "vocabulary")
    (found.where(F.length("word") >= least).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= count)
     .write.parquet(path))
    vocabulary = spark.read.parquet(path)
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = near_pairs(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    accepted = -F.col("best.n") >= times * F.col("n")
    path = work_path(spark, "forms")
    (vocabulary.join(near, "word", "left")
     .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(accepted, F.col("best.word")).alias("form"),
             F.when(accepted, -F.col("best.n")).alias("form_n")).write.parquet(path))
    forms = spark.read.parquet(path)
    # Each step leads to a more frequent word, so there are no circles; every round doubles the steps taken.
    roots = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            break
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()
    return (forms.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
