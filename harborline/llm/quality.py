"""Document quality by the votes of the nearest labelled documents.

A document becomes counts of its words and of their written forms (case, digits,
punctuation and immediate repeats). A word is at most 20 letters or digits with the
punctuation after them, so texts without spaces count piece by piece. Latent semantic
analysis of labelled documents gives a small space in which every document is compared
with all labelled vectors by exact cosine products; the nearest ones vote with their similarity.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harborline.llm.workers import ship, slices

#: Bins that hashed forms are counted in; the last one counts immediate repeats.
FORMS = 1024
#: Bins that hashed words are counted in, whatever their case and punctuation.
WORDS = 2048
BINS = FORMS + WORDS
#: Weight of a document's words against that of its forms.
WORDS_SHARE = 0.7
#: Power iterations that turn the latent axes towards the strongest ones.
PASSES = 12
#: Words whose bins a worker remembers.
REMEMBERED = 200_000

_DIGITS, _LETTERS, _MARKS = re.compile(r"\d+"), re.compile(r"[^\W\d_]+"), re.compile(r"[\W_]+")
#: Letters and digits with the punctuation after them, both of bounded length.
_PIECE = re.compile(r"[^\W_]{1,20}(?:[^\w\s]|_){0,20}|(?:[^\w\s]|_){1,20}")


def _case(match: re.Match) -> str:
    word = match[0]
    if word.islower():
        return "x"
    if len(word) > 1 and word.isupper():
        return "X"
    return "Xx" if word[1:].islower() or len(word) == 1 else "xX"


class Counter:
    """Counts the words and written forms of texts inside one Python process."""

    def __init__(self) -> None:
        self.bins: dict[str, int] = {}

    def __call__(self, text: str) -> np.ndarray:
        words = _PIECE.findall(text)
        if len(self.bins) > REMEMBERED:
            self.bins.clear()
        known = self.bins
        for word in set(words).difference(known):
            form = zlib.crc32(_LETTERS.sub(_case, _DIGITS.sub("9", word)).encode()) % (FORMS - 1)
            known[word] = form * WORDS + zlib.crc32(_MARKS.sub("", word).lower().encode()) % WORDS
        forms, plain = np.divmod(np.array([known[w] for w in words], dtype="i4"), WORDS)
        counts = np.concatenate([np.bincount(forms, minlength=FORMS), np.bincount(plain, minlength=WORDS)])
        counts[FORMS - 1] = sum(map(eq, words, words[1:]))
        return counts.astype("f4")


class Model:
    """Labelled documents as unit vectors in the latent space."""

    def __init__(self, counts: np.ndarray, labels: np.ndarray, dimensions: int, neighbours: int) -> None:
        self.neighbours, self.labels = min(neighbours, len(labels)), labels.astype("f4")
        seen = (counts > 0).sum(axis=0)
        self.weight = (np.log((1 + len(counts)) / (1 + seen)) + 1).astype("f4")
        self.axes = np.linalg.qr(np.random.default_rng(1).normal(size=(BINS, dimensions)))[0].astype("f4")
        terms = self._terms(counts)
        if len(labels):
            for _ in range(PASSES):
                self.axes = np.linalg.qr(terms.T @ (terms @ self.axes))[0]
        self.vectors = _unit(terms @ self.axes)

    def _terms(self, counts: np.ndarray) -> np.ndarray:
        """Weighted counts; forms and words each have a fixed length, whatever their numbers."""
        terms = np.log1p(counts)
        terms *= self.weight
        terms[:, :FORMS] = _unit(terms[:, :FORMS])
        terms[:, FORMS:] = _unit(terms[:, FORMS:]) * WORDS_SHARE
        return terms

    def _latent(self, counts: np.ndarray) -> np.ndarray:
        return _unit(self._terms(counts) @ self.axes)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Share of votes for label 1 of each row of counts; 0.5 without any vote."""
        if not self.neighbours:
            return np.full(len(counts), 0.5)
        likeness = self._latent(counts) @ self.vectors.T
        near = np.argpartition(-likeness, self.neighbours - 1, axis=1)[:, :self.neighbours]
        votes = np.take_along_axis(likeness, near, axis=1).clip(0).astype("f8") ** 2
        total = votes.sum(axis=1)
        return np.where(total > 0, (votes * self.labels[near]).sum(axis=1) / np.maximum(total, 1e-12), 0.5).clip(0, 1)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def fit(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
        sample_rows: int = 6_000, dimensions: int = 32, neighbours: int = 15) -> Model:
    """Learn from about ``sample_rows`` labelled documents, which also bounds what is broadcast.

    Labels are 0 or 1; rows with a null key or label are left out.
    """
    ship(documents.sparkSession)
    marked = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).dropna()
    n = marked.count()
    if n > sample_rows:
        marked = marked.sample(sample_rows / n, seed=1)

    # Only the bins that a text fills travel to the driver.
    @F.arrow_udf("struct<bins: array<int>, counts: array<float>>")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = Counter()
        for texts in batches:
            counts = [counter(t) for part in slices(texts) for t in part]
            bins = [np.flatnonzero(c).astype("i4") for c in counts]
            yield pa.StructArray.from_arrays([pa.array(bins, pa.list_(pa.int32())), pa.array(
                [c[b] for c, b in zip(counts, bins, strict=True)], pa.list_(pa.float32()))], ["bins", "counts"])

    # The sample is bounded, so it can be broadcast to the documents.
    rows = (documents.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(marked), "key")
            .select(count("text").alias("filled"), "label").select("filled.*", "label").toArrow())
    bins = rows["bins"].combine_chunks()
    counts = np.zeros((len(rows), BINS), dtype="f4")
    counts[np.repeat(np.arange(len(rows)), bins.value_lengths().to_numpy()), bins.flatten().to_numpy()] = (
        rows["counts"].combine_chunks().flatten().to_numpy())
    return Model(counts, rows["label"].to_numpy(), dimensions, neighbours)


def scorer(spark: SparkSession, model: Model) -> Callable[[Column], Column]:
    """A column function from text to a score from 0 to 1; higher means label 1 is likelier.

    Null counts as empty. Texts that share nothing with any labelled document, such
    as empty ones, and all texts if nothing was labelled, get 0.5.
    """
    ship(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter, fitted = Counter(), shared.value
        for texts in batches:
            block, out = [], []
            for part in slices(texts):
                for text in part:
                    block.append(counter(text))
                    if len(block) == 500:
                        out.append(fitted.score(np.array(block)))
                        block = []
            if block:
                out.append(fitted.score(np.array(block)))
            yield pa.array(np.concatenate(out) if out else np.empty(0))

    return score
