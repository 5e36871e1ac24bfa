"""Packing of tokenized documents into sequences of a fixed size by length patterns.

The packing is planned on the histogram of piece lengths alone. Patterns of up to
three lengths that fill a sequence exactly get repeat counts by a non-negative
least squares fit to the histogram. The counts are rounded down, and the pieces
left over are packed best fit first. Then every piece looks up its place by its
length and its number among the pieces of that length, so no task ever sees more
than its share of the pieces and the plan's size doesn't follow the input.
"""

from __future__ import annotations

import base64
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harborline.llm.byte_pairs import SPLIT, read_ranks
from harborline.llm.workers import ship, slices
from harborline.session import work_path

#: Words whose ids a worker remembers.
REMEMBERED = 600_000
#: Pieces of one length are numbered in at least so many groups, each in its own task.
GROUPS = 256


class Tokenizer:
    """Token ids of whole texts, remembering the words between single spaces."""

    def __init__(self, ranks: bytes) -> None:
        vocab = {base64.b64decode(t): int(r) for t, r in (x.split() for x in ranks.splitlines() if x.strip())}
        self._encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=vocab, special_tokens={})
        self._known: dict[str, bytes] = {}

    def _encode(self, text: str) -> bytes:
        return np.array(self._encoding.encode_ordinary(text), dtype="<u4").tobytes()

    def ids(self, text: str) -> bytes:
        """Little-endian unsigned 32-bit ids.

        A space before a visible character always begins a token, so the words
        between spaces can be encoded apart, unless white space follows a space.
        """
        first, *rest = text.split(" ")
        known = self._known
        if new := set(rest).difference(known):
            if any(not w or w[0].isspace() for w in new):
                return self._encode(text)
            if len(known) > REMEMBERED:
                known.clear()
                new = set(rest)
            for word in new:
                known[word] = self._encode(" " + word)
        return self._encode(first) + b"".join(map(known.__getitem__, rest))


def cut(ids: bytes, size: int) -> list[tuple[int, int, int]]:
    """(start, length, CRC-32) of a document's pieces; only the first may be shorter than ``size``."""
    n = len(ids) // 4
    edges = [0, *range(n % size or size, n + 1, size)] if n > size else [0, n]
    return [(a, b - a, zlib.crc32(ids[4 * a:4 * b])) for a, b in zip(edges, edges[1:], strict=False)]


def pieces(documents: DataFrame, ranks_path: str, end_id: int, size: int, key: str, text: str) -> DataFrame:
    """One row per piece: the key, piece, start, length and ids_crc32."""
    ship(documents.sparkSession)
    ranks = documents.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    end = np.array([end_id], dtype="<u4").tobytes()
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]))

    @F.arrow_udf("array<struct<start: bigint, length: bigint, ids_crc32: bigint>>")
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = _tokenizer(ranks.value)
        for texts in batches:
            found = [cut(tokenizer.ids(t) + end, size) for part in slices(texts) for t in part]
            ends = np.cumsum([0, *map(len, found)]).astype("i4")
            rows = np.array([p for ps in found for p in ps], dtype="i8").reshape(-1, 3)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(
                [pa.array(rows[:, i]) for i in range(3)], fields=list(kind.value_type)))

    return (documents.select(F.col(key), F.posexplode(tokenize(text)).alias("piece", "_")).select(key, "piece", "_.*"))


@cache
def _tokenizer(ranks: bytes) -> Tokenizer:
    """One tokenizer a Python worker, kept between its tasks."""
    return Tokenizer(ranks)


def fit_patterns(histogram: np.ndarray, patterns: np.ndarray, rounds: int = 60, at_once: int = 48) -> np.ndarray:
    """Non-negative repeat counts x that bring the patterns' lengths closest to the histogram.

    An active-set fit: the patterns that the remainder wants most join in, a least
    squares fit follows, and those that would turn negative leave again.
    """
    x, active = np.zeros(len(patterns)), np.empty(0, dtype=int)

    def uses(chosen: np.ndarray) -> np.ndarray:
        a = np.zeros((len(histogram), len(chosen)))
        for slot in patterns[chosen].T:
            np.add.at(a, (slot, np.arange(len(chosen))), slot > 0)
        return a

    rest = histogram.astype(float)
    for _ in range(rounds):
        want = np.where(patterns > 0, rest[patterns], 0).sum(axis=1)
        want[active] = 0
        new, taken = [], set()
        for p in np.argsort(-want, kind="stable")[:20 * at_once]:
            lengths = set(patterns[p].tolist()) - {0}
            if want[p] <= 1 or len(new) == at_once:
                break
            if not lengths & taken:
                new.append(p)
                taken |= lengths
        if not new:
            break
        active = np.concatenate([active, new])
        while len(active):
            a = uses(active)
            fit = np.linalg.solve(a.T @ a + 1e-6 * np.eye(len(active)), a.T @ histogram)
            if (fit > 0).all():
                x[active] = fit
                break
            low = fit <= 0
            step = np.min(x[active][low] / np.maximum(x[active][low] - fit[low], 1e-12))
            x[active] += step * (fit - x[active])
            gone = low & (x[active] <= 1e-9)
            x[active[gone]] = 0
            active = active[~gone]
        rest = histogram - uses(active) @ x[active]
    return x


def plan(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """(lengths in a sequence, number of such sequences) that hold every piece.

    ``histogram[n]`` counts the pieces of length n; the last n is the sequence size.
    """
    size, left = len(histogram) - 1, histogram.astype("i8").copy()
    runs = [((size,), int(left[size]))]
    left[size] = 0
    there = np.flatnonzero(left)
    first, second = (g.ravel() for g in np.meshgrid(there, np.append(0, there)))
    third = size - first - second
    fits = (third >= second) & (first >= third) & (left[np.maximum(third, 0)] > 0)
    patterns = np.stack([first, third, second], axis=1)[fits]
    if len(patterns):
        counts = np.floor(fit_patterns(left, patterns) + 1e-6).astype("i8")
        for p in np.argsort(-counts, kind="stable"):
            if not counts[p]:
                break
            need = Counter(n for n in patterns[p].tolist() if n)
            times = min(int(counts[p]), *(int(left[n]) // k for n, k in need.items()))
            if times:
                runs.append((tuple(need.elements()), times))
                for n, k in need.items():
                    left[n] -= k * times
    return [r for r in runs if r[1]] + best_fit(left)


def best_fit(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Pack the longest pieces first, each where it leaves the least room; equal sequences go together."""
    size = len(histogram) - 1
    room: dict[int, Counter] = {}
    for n in range(size, 0, -1):
        count = int(histogram[n])
        while count:
            space = min((s for s in room if s >= n), default=None)
            if space is None:
                each = size // n
                for k, times in ((each, count // each), (count % each, 1)):
                    if k and times:
                        room.setdefault(size - k * n, Counter())[(n,) * k] += times
                break
            held, times = room[space].popitem()
            if not room[space]:
                del room[space]
            used = min(times, count)
            if times > used:
                room.setdefault(space, Counter())[held] += times - used
            room.setdefault(space - n, Counter())[(*held, n)] += used
            count -= used
    return [run for held in room.values() for run in held.items()]


class Places:
    """Where the k-th piece of each length goes."""

    def __init__(self, runs: list[tuple[tuple[int, ...], int]]) -> None:
        rows, taken, base = [], Counter(), 0
        for lengths, times in runs:
            offset = 0
            for n in lengths:
                rows.append((n, taken[n], base, offset))
                taken[n] += times
                offset += n
            base += times
        self.sequences = base
        table = np.array(sorted(rows), dtype="i8").reshape(-1, 4)
        self.length, self.start, self.base, self.offset = table.T
        self.first = {int(n): int(i) for n, i in zip(*np.unique(self.length, return_index=True), strict=True)}
        self.last = {n: int(np.searchsorted(self.length, n, side="right")) for n in self.first}

    def find(self, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces given by length and number among their like."""
        row = np.empty(len(lengths), dtype="i8")
        for n in np.unique(lengths).tolist():
            of = lengths == n
            a, b = self.first[n], self.last[n]
            row[of] = a + np.searchsorted(self.start[a:b], numbers[of], side="right") - 1
        return self.base[row] + numbers - self.start[row], self.offset[row]


def pack(documents: DataFrame, ranks_path: str, end_id: int, size: int = 1024, key: str = "doc_id",
         text: str = "text") -> DataFrame:
    """Pack all documents into sequences of at most ``size`` tokens.

    Each document's ids end with ``end_id``; null and empty texts are that id alone.
    Only documents longer than ``size`` are cut. Returns the key, piece, start, length,
    ids_crc32, sequence_id and offset of every piece; rows with repeated or null keys
    are packed like any other, and no documents give no rows.
    """
    spark = documents.sparkSession
    path = work_path(spark, "pieces")
    pieces(documents, ranks_path, end_id, size, key, text).write.parquet(path)
    rows = spark.read.parquet(path)

    histogram = np.zeros(size + 1, dtype="i8")
    for n, count in rows.groupBy("length").count().collect():
        histogram[n] = count
    places = spark.sparkContext.broadcast(Places(plan(histogram)))

    # Numbers pieces of one length across tasks: within a group, then by the sizes of the groups before it.
    groups = max(GROUPS, int(histogram.sum()) // 1_000_000)
    order = [key, "piece", "ids_crc32", "start"]
    grouped = rows.withColumn("_group", F.pmod(F.xxhash64(*order), F.lit(groups)))
    before = (grouped.groupBy("length", "_group").count()
              .withColumn("_before", F.sum("count").over(Window.partitionBy("length").orderBy("_group")) - F.col("count"))
              .drop("count"))
    within = F.row_number().over(Window.partitionBy("length", "_group").orderBy(*order)) - 1
    kind = pa.struct([("sequence_id", pa.int64()), ("offset", pa.int64())])

    @F.arrow_udf("sequence_id bigint, offset bigint")
    def place(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        found = places.value.find(lengths.to_numpy(), numbers.to_numpy())
        return pa.StructArray.from_arrays([pa.array(x) for x in found], fields=list(kind))

    return (grouped.withColumn("_within", within).join(before, ["length", "_group"])
            .select(key, "piece", "start", "length", "ids_crc32",
                    place("length", F.col("_before") + F.col("_within")).alias("_")).select("*", "_.*").drop("_"))
