"""Language identification by word-first backoff.

A known word scores by the logarithm of its relative frequency in each language.
An unseen word falls back to its character n-grams, from the longest that any
language knows to single characters. A text's language is the one with the best
mean word score.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache, reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harborline.llm.workers import ship, slices

#: The answer for texts without any letter.
UNDETERMINED = "und"
#: Cost of a feature that a language lacks, as a negative decimal logarithm.
ABSENT = 7.0
#: Letters of the words whose scores a worker remembers.
REMEMBERED = 3_000_000
#: Letters up to which a run counts as a word; longer runs, as of languages written
#: without spaces, are known by their n-grams alone.
LONGEST_WORD = 60

_WORD = re.compile(r"[^\W\d_]+")


class Model:
    """Costs of words and character n-grams: one row a feature, one column a language."""

    def __init__(self, languages: list[str], rows: list[tuple[str, bool, str, int, int]], longest: int) -> None:
        """``rows`` holds (language, is a word, feature, its count, all counts of that kind)."""
        self.languages, self.longest = languages, longest
        self.words: dict[str, int] = {}
        self.grams: dict[str, int] = {}
        for _, is_word, feature, _, _ in rows:
            (self.words if is_word else self.grams).setdefault(feature, len(self.words) + len(self.grams))
        self.costs = np.full((len(self.words) + len(self.grams), len(languages)), ABSENT, dtype="f4")
        column = {language: i for i, language in enumerate(languages)}
        for language, is_word, feature, n, total in rows:
            self.costs[(self.words if is_word else self.grams)[feature], column[language]] = -np.log10(n / total)

    def features(self, word: str) -> list[int]:
        """Rows whose mean is the cost of a word; none if nothing in it is known."""
        if (known := self.words.get(word)) is not None:
            return [known]
        spaced, grams = f" {word} ", self.grams
        for size in range(min(self.longest, len(spaced)), 0, -1):
            found = [g for i in range(len(spaced) - size + 1) if (g := grams.get(spaced[i:i + size])) is not None]
            if found:
                return found
        return []


class Scorer:
    """Scores texts inside one Python process and remembers the words it has met."""

    def __init__(self, model: Model) -> None:
        self.model = model
        self._forget()

    def _forget(self) -> None:
        self.row: dict[str, int] = {}
        self.letters = 0
        # The last column counts the words that have costs.
        self.costs = np.zeros((1024, len(self.model.languages) + 1), dtype="f4")

    def _learn(self, words: set[str]) -> None:
        """Add the costs of new words, all in one step."""
        features = {word: self.model.features(word) for word in words}
        known = {word: rows for word, rows in features.items() if rows}
        first = len(self.row)
        self.letters += sum(map(len, words))
        self.row.update(zip([*known, *(w for w in words if w not in known)], range(first, first + len(words)), strict=True))
        while len(self.row) > len(self.costs):
            self.costs = np.concatenate([self.costs, np.zeros_like(self.costs)])
        if known:
            sizes = np.array([len(rows) for rows in known.values()])
            flat = self.model.costs[[row for rows in known.values() for row in rows]]
            new = self.costs[first:first + len(known)]
            new[:, :-1] = np.add.reduceat(flat, np.cumsum(sizes) - sizes, axis=0) / sizes[:, None]
            new[:, -1] = 1

    def predict(self, text: str) -> tuple[str, float]:
        words = _WORD.findall(text.lower())
        if not self.model.languages or not any(c.isalpha() for w in words for c in w):
            return UNDETERMINED, 0.0
        if self.letters > REMEMBERED:
            self._forget()
        row = self.row
        if new := set(words).difference(row):
            self._learn(new)
        total = self.costs[[row[w] for w in words]].sum(axis=0, dtype="f8")
        mean = total[:-1] / max(total[-1], 1)
        odds = 10.0 ** (mean.min() - mean)
        best = int(np.argmin(mean))
        return self.model.languages[best], float(odds[best] / odds.sum())


def _cut(repeats: dict[int, int], most: int) -> tuple[int, float]:
    """The count above which all features stay, and the share that stays of those with just that count.

    ``repeats`` says how many features have each count; about ``most`` features stay.
    """
    left = most
    for n in sorted(repeats, reverse=True):
        if repeats[n] > left:
            return n, left / repeats[n]
        left -= repeats[n]
    return 0, 0.0


def _share(sizes: list[int], most: int) -> float:
    """The size to which all groups must be cut to hold ``most`` rows together; smaller groups stay whole."""
    left = most
    for i, size in enumerate(sorted(sizes)):
        if size > left / (len(sizes) - i):
            return left / (len(sizes) - i)
        left -= size
    return float(most)


@lru_cache(maxsize=1)
def _scorer(model: Model) -> Scorer:
    """One scorer a Python worker, kept between its tasks."""
    return Scorer(model)


def fit(labelled: DataFrame, text: str = "text", language: str = "lang", sample_rows: int = 20_000,
        words: int = 30_000, grams: int = 20_000, longest: int = 5) -> Model:
    """Learn from about ``sample_rows`` of the rows that have a text and a language.

    Common languages are sampled down to one size; rarer ones keep all their rows.

    Keeps about the ``words`` commonest words and ``grams`` commonest character n-grams
    (up to ``longest`` characters, word ends as spaces) of each language, so the
    model's size doesn't follow the input. Where features of equal count don't all fit,
    a share of them stays, chosen by hash. N-grams come from runs of letters of any length.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(language).alias("lang")).dropna()
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    share = _share(list(sizes.values()), sample_rows)
    drawn = {lang: min(1.0, share / n) for lang, n in sizes.items()}
    if min(drawn.values(), default=1.0) < 1:
        rows = rows.sampleBy("lang", drawn, seed=1)
    word = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1)))
    counts = (rows.select("lang", word.alias("feature"))
              .groupBy("lang", "feature").agg(F.count("*").alias("n"))).persist()
    spaced = F.concat(F.lit(" "), "feature", F.lit(" "))
    pieces = F.flatten(F.transform(F.sequence(F.lit(1), F.lit(longest)), lambda size: F.transform(
        F.filter(F.sequence(F.lit(1), F.length("feature") + 2), lambda i: i + size <= F.length("feature") + 3),
        lambda i: F.substring(spaced, i, size))))
    parts = (counts.select("lang", F.explode(pieces).alias("feature"), "n")
             .groupBy("lang", "feature").agg(F.sum("n").alias("n")))
    found = []
    for is_word, features, most in ((True, counts.where(F.length("feature") <= LONGEST_WORD), words), (False, parts.persist(), grams)):
        size = F.lit(0) if is_word else F.length("feature")
        sized, totals, repeats = features.withColumn("length", size), {}, {}
        # Few rows: a count that many features share is one row.
        for lang, length, n_, times in sized.groupBy("lang", "length", "n").count().collect():
            totals[lang, length] = totals.get((lang, length), 0) + n_ * times
            of_lang = repeats.setdefault(lang, {})
            of_lang[n_] = of_lang.get(n_, 0) + times
        cuts = {lang: _cut(of_lang, most) for lang, of_lang in repeats.items()}
        common = [(F.col("lang") == lang) & ((F.col("n") > n_) | (F.col("n") == n_) & (F.crc32("feature") < int(part * 2**32)))
                  for lang, (n_, part) in cuts.items()]
        if common:
            kept = sized.where(reduce(or_, common)).select("lang", "feature", "n", "length").toArrow()
            found += [(r["lang"], is_word, r["feature"], r["n"], totals[r["lang"], r["length"]]) for r in kept.to_pylist()]
    counts.unpersist()
    parts.unpersist()
    languages = {}
    for language_, is_word, _, count, _ in found:
        languages[language_] = languages.get(language_, 0) + count * is_word / drawn[language_]
    return Model(sorted(languages, key=lambda x: (-languages[x], x)), found, longest)


def predictor(spark: SparkSession, model: Model) -> Callable[[Column], Column]:
    """A column function from text to its language and a score from 0 to 1.

    Null texts and texts without a letter are ``und`` with score 0, and so is every
    text if the model has no language. A text of which nothing is known gets the
    commonest language with an even score.
    """
    ship(spark)
    shared = spark.sparkContext.broadcast(model)
    schema = pa.struct([("lang", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("lang string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = _scorer(shared.value)
        for texts in batches:
            found = [scorer.predict(t) for part in slices(texts) for t in part]
            yield pa.array([{"lang": lang, "score": score} for lang, score in found], schema)

    return predict
