"""Aligns the tokens that two tokenizers make of the same text, and weighs the links over a corpus.

One tokenizer is byte-level BPE (A), the other made of pieces with byte fallback (B). The
character offsets of A and the spans of B give the places where tokens end; inside a
character of several bytes, and for pieces that are a single byte, the decoded bytes do.
Where tokens of both end together, the text is cut into groups; inside a group every two
tokens that share bytes are linked.

A text is encoded in words: before a space that follows a visible character both
tokenizers always cut, so equal words are encoded once and remembered for a while. Blocks
are written with the number of links each text has of each pair of ids. The pairs are
summed over all blocks, and each block gets the sums of its own pairs back.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import chain
from operator import attrgetter

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from harborline.llm.workers import ship
from harborline.session import work_path

#: Characters of text in a block, and words that are encoded in one go.
BLOCK, AT_ONCE = 6_000_000, 5000
#: Words that a worker remembers, and the longest one of them, which bounds the memory.
REMEMBERED, LONGEST = 500_000, 60

# U+180E counts as white space in some versions of Unicode only, so nothing is cut behind it.
_CUT = re.compile("(?<=[^\\s᠎]) ")
#: Stands for a space in the pieces of B; a text that holds it can't be told from one with a space.
_SPACE = "▁"

_ID, _END = attrgetter("id"), attrgetter("end")

_COUNTS = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint"


def _byte_alphabet() -> dict[str, int]:
    """The printable characters by which byte-level vocabularies write the 256 bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Aligner:
    """Encodes words with both tokenizers inside one Python process."""

    def __init__(self, byte_level: str, pieces: bytes) -> None:
        """``byte_level`` is the content of a tokenizer's JSON file, ``pieces`` that of a piece model."""
        self._a = Tokenizer.from_str(byte_level)
        self._a.encode_special_tokens = True
        self._b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        alphabet = _byte_alphabet()
        vocabulary = self._a.get_vocab()
        self._bytes_a = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self._bytes_a[i] = bytes(alphabet[c] for c in token) if set(token) <= alphabet.keys() else token.encode()
        ids = range(self._b.get_piece_size())
        self._known: dict[str, tuple[str, int, int, int, np.ndarray] | None] = {}
        self._single = np.array([self._b.is_byte(i) for i in ids])
        names = [self._b.id_to_piece(i) for i in ids]
        self._bytes_b = [bytes([int(p[3:5], 16)]) if one else p.replace(_SPACE, " ").encode()
                         for p, one in zip(names, self._single, strict=True)]
        self._long_a, self._long_b = (np.array(list(map(len, x))) for x in (self._bytes_a, self._bytes_b))
        # Every id as text: of A inside a group and at its end, then the same of B.
        shown = [f"{i}{mark}" for size, marks in ((len(self._bytes_a), ",|"), (len(ids), ",;")) for mark in marks for i in range(size)]
        self._shown, self._width = np.array(shown, object), np.array(list(map(len, shown)))

    def _ends(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
        """Ids of A and B in a text that starts with a space, and the byte where each ends; None if bytes are lost."""
        raw = text.encode()
        coded = self._a.encode(text, add_special_tokens=False)
        pieces = self._b.encode(text[1:], return_type="proto").pieces
        a, b = coded.ids, list(map(_ID, pieces))
        if b"".join(map(self._bytes_a.__getitem__, a)) != raw or b"".join(map(self._bytes_b.__getitem__, b)) != raw:
            return None
        a, b = np.array(a), np.array(b)
        offsets = np.fromiter(chain.from_iterable(coded.offsets), "i8", 2 * len(a)).reshape(-1, 2)
        at = np.arange(len(text) + 1)
        if len(raw) > len(text):
            point = np.frombuffer(text.encode("utf-32-le"), "u4")
            at = np.concatenate([[0], np.cumsum(1 + (point > 0x7F) + (point > 0x7FF) + (point > 0xFFFF))])
        inside = np.append(offsets[1:, 0] < offsets[:-1, 1], False)  # the next token starts in the same character
        ends_a = np.where(inside, np.cumsum(self._long_a[a]), at[offsets[:, 1]])
        ends_b = np.where(self._single[b], np.cumsum(self._long_b[b]), np.fromiter(map(_END, pieces), "i8", len(b)) + 1)
        return a, ends_a, b, ends_b

    def _groups(self, a: np.ndarray, b: np.ndarray, to_a: np.ndarray, to_b: np.ndarray) -> tuple[str, np.ndarray]:
        """All groups as text, each closed by a semicolon, and where each ends there; ``to_a`` and ``to_b`` count the tokens up to its end."""
        last_a, last_b = np.zeros(len(a), "i8"), np.zeros(len(b), "i8")
        last_a[to_a - 1] = last_b[to_b - 1] = 1
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        which = np.empty(len(a) + len(b), "i8")
        which[np.arange(len(a)) + np.append(0, to_b)[group_a]] = a + last_a * len(self._bytes_a)
        which[np.arange(len(b)) + to_a[group_b]] = b + last_b * len(self._bytes_b) + 2 * len(self._bytes_a)
        return "".join(self._shown[which].tolist()), np.cumsum(self._width[which])[to_a + to_b - 1]

    def align(self, words: list[str]) -> list[tuple[str, int, int, int, np.ndarray] | None]:
        """For each word, with a space before it: its groups as text, each closed by a semicolon, the numbers of A's and B's
        tokens and of groups, and its links, each as A's id times 2**32 plus B's. None where bytes are lost."""
        found = self._ends("".join([" " + w for w in words]))
        if found is None:
            if len(words) == 1:
                return [None]
            half = len(words) // 2
            return self.align(words[:half]) + self.align(words[half:])
        a, ends_a, b, ends_b = found
        stops = np.cumsum([len(w.encode()) + 1 for w in words])
        ends = np.union1d(ends_a, ends_b)
        links = (a[np.searchsorted(ends_a, ends)] << 32) + b[np.searchsorted(ends_b, ends)]
        common = np.intersect1d(ends_a, ends_b, assume_unique=True)
        to_a, to_b = (np.searchsorted(e, common, side="right") for e in (ends_a, ends_b))
        text, closed = self._groups(a, b, to_a, to_b)
        words_end = np.searchsorted(common, stops, side="right")
        sizes = [np.diff(places, prepend=0).tolist() for places in (to_a[words_end - 1], to_b[words_end - 1], words_end)]
        shown, linked = closed[words_end - 1].tolist(), np.searchsorted(ends, stops, side="right").tolist()
        return [(text[i:j], *counts, links[p:q]) for i, j, *counts, p, q in
                zip([0, *shown], shown, *sizes, [0, *linked], linked, strict=False)]

    def align_all(self, words: list[str]) -> list[tuple[str, int, int, int, np.ndarray] | None]:
        """:meth:`align` for any words; one that ends in white space, as texts may, is encoded behind another."""
        known = self._known
        if len(known) > REMEMBERED:
            known.clear()
        new = [w for w in words if w not in known]
        closed = [w for w in new if w and not w[-1].isspace()]
        found = {w: self.align(["x", w])[1] for w in new if not w or w[-1].isspace()}
        for start in range(0, len(closed), AT_ONCE):
            part = closed[start:start + AT_ONCE]
            found.update(zip(part, self.align(part), strict=True))
        out = [found[w] if w in found else known[w] for w in words]
        known.update((w, result) for w, result in found.items() if len(w) <= LONGEST)
        return out


def _numbered() -> defaultdict[str, int]:
    """Numbers words in the order in which they are first looked up."""
    words = defaultdict(int)
    words.default_factory = words.__len__
    return words


@cache
def _aligner(byte_level: str, pieces: bytes) -> Aligner:
    """One aligner a Python worker, kept between its tasks."""
    return Aligner(byte_level, pieces)


def _block(name: str, aligner: Aligner, keys: list, words: list[str], texts: list[np.ndarray | None], digest: bool,
           schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The rows of a block: its texts with their links, then its pairs of ids."""
    aligned = aligner.align_all(words)
    lost = np.array([w is None for w in aligned], bool)
    nothing = ("", 0, 0, 0, np.empty(0, "i8"))
    shown, *numbers, links = zip(*[w or nothing for w in aligned], strict=True) if aligned else [()] * 5
    counts = np.array([*numbers, list(map(len, links))], "i8").T
    starts = np.cumsum(counts[:, 3]) - counts[:, 3]
    pairs, place = np.unique(np.concatenate([nothing[-1], *links]), return_inverse=True)
    total = np.zeros(len(pairs), "i8")
    rows = {"n": [], "groups": [], "links": []}
    for numbers in texts:
        if numbers is None or lost[numbers].any():
            rows["n"].append((0, 0, 0, 0))
            rows["groups"].append("")
            rows["links"].append(b"")
            continue
        long = counts[numbers, 3]
        at = np.repeat(starts[numbers] - np.cumsum(long) + long, long) + np.arange(long.sum())
        used, times = np.unique(place[at], return_counts=True)
        total[used] += times
        rows["n"].append(counts[numbers].sum(axis=0).tolist())
        rows["links"].append(zlib.compress(np.concatenate([np.diff(used, prepend=0), times]).astype("<u4").tobytes(), 1))
        if digest:
            sha = hashlib.sha256()
            for start in range(0, len(numbers), 100_000):
                part = "".join([shown[i] for i in numbers[start:start + 100_000].tolist()])
                sha.update(part[:-1 if start + 100_000 >= len(numbers) else None].encode())
            rows["groups"].append(sha.hexdigest())
        else:
            rows["groups"].append("".join([shown[i] for i in numbers.tolist()])[:-1])

    def batch(size: int, columns: dict) -> pa.RecordBatch:
        columns["block"] = [name] * size
        return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type)
                                           for f in schema], schema=schema)

    for start in range(0, len(texts), 2000):
        some = slice(start, start + 2000)
        columns = dict(zip(("n_a", "n_b", "n_groups", "n_links"), zip(*rows["n"][some], strict=True), strict=True))
        yield batch(len(keys[some]), columns | {"id": keys[some], "groups": rows["groups"][some], "links": rows["links"][some]})
    for start in range(0, len(pairs), 50_000):
        some = slice(start, start + 50_000)
        yield batch(len(pairs[some]), {"a": pairs[some] >> 32, "b": pairs[some] & 0xFFFFFFFF, "n": total[some],
                                       "place": np.arange(len(pairs))[some]})


def align(documents: DataFrame, byte_level: str, pieces: str, key: str = "doc_id", text: str = "text",
          digest: bool = False) -> DataFrame:
    """Align the tokens of every text, and weigh its links by how often the corpus links their ids.

    ``byte_level`` and ``pieces`` are the tokenizers' files; each text is read with a space before
    it and without special tokens. Returns for every row: the key; ``n_a``, ``n_b``, ``n_groups``,
    ``n_links``; ``n_best``, the links whose pair of ids is the most frequent one of its B id, ties
    included; ``count_sum``, the frequencies of all its links added up; and ``groups``, as in
    ``12,7|5;3|9,4``: ids of A, then of B. With ``digest`` that is its SHA-256 in hex instead, which
    keeps the tables between the steps small.

    Texts that are null or empty, or whose bytes a tokenizer does not keep, have zeros and ''. Rows
    with repeated or null keys are treated like any other.
    """
    spark = documents.sparkSession
    ship(spark)
    with open(byte_level, encoding="utf-8") as a, open(pieces, "rb") as b:
        files = spark.sparkContext.broadcast((a.read(), b.read()))
    rows = documents.select(F.col(key).alias("id"), F.col(text).alias("text"))
    schema = StructType([*StructType.fromDDL(
        f"block string, {_COUNTS}, groups string, links binary, a int, b int, n bigint, place int"), rows.schema["id"]])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files.value)
        arrow = None
        partition, block, size = TaskContext.get().partitionId(), 0, 0
        keys, words, texts = [], _numbered(), []
        for batch in batches:
            arrow = arrow or _arrow(batch.schema.field("id").type)
            for i in range(batch.num_rows):
                body = batch["text"][i].as_py()
                keys.append(batch["id"][i].as_py())
                usable = body and _SPACE not in body
                texts.append(np.fromiter(map(words.__getitem__, _CUT.split(body)), "i4") if usable else None)
                size += len(body or "")
                if size >= BLOCK:
                    yield from _block(f"{partition}:{block}", aligner, keys, list(words), texts, digest, arrow)
                    block, size = block + 1, 0
                    keys, words, texts = [], _numbered(), []
        if keys:
            yield from _block(f"{partition}:{block}", aligner, keys, list(words), texts, digest, arrow)

    path = work_path(spark, "aligned")
    rows.mapInArrow(encode, schema).write.parquet(path)
    found = spark.read.parquet(path)
    pairs = found.where("place IS NOT NULL").select("block", "place", "a", "b", "n")
    totals = pairs.groupBy("a", "b").agg(F.sum("n").alias("count"))
    best = totals.groupBy("b").agg(F.max("count").alias("most"))
    weights = (pairs.select(F.col("block").alias("within"), "place", "a", "b")
               .join(totals.join(best, "b").select("a", "b", "count", (F.col("count") == F.col("most")).alias("best")), ["a", "b"])
               .select("within", "place", "count", "best"))
    texts = found.where("place IS NULL").select("block", "id", "n_a", "n_b", "n_groups", "n_links", "groups", "links")

    def weigh(texts: pa.Table, weights: pa.Table) -> pa.Table:
        count, best = np.zeros((2, weights.num_rows), "i8")
        place = weights["place"].to_numpy()
        count[place], best[place] = weights["count"].to_numpy(), weights["best"].to_numpy(zero_copy_only=False)
        sums = []
        for links in texts["links"]:
            used, times = np.frombuffer(zlib.decompress(links.as_py()) if links.as_py() else b"", "<u4").astype("i8").reshape(2, -1)
            used = np.cumsum(used)
            sums.append((int(times @ best[used]), int(times @ count[used])))
        columns = [texts[c] for c in ("id", "n_a", "n_b", "n_groups", "n_links")]
        columns += [pa.array([s[i] for s in sums], pa.int64()) for i in (0, 1)]
        return pa.table([*columns, texts["groups"]], names=names)

    names = ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    counts = texts.select("id", "n_a", "n_b", "n_groups", "n_links", F.lit(0).cast("bigint").alias("n_best"),
                          F.lit(0).cast("bigint").alias("count_sum"), "groups")
    return (texts.groupBy("block").cogroup(weights.groupBy("within")).applyInArrow(weigh, counts.schema)
            .withColumnRenamed("id", key))


def _arrow(key: pa.DataType) -> pa.Schema:
    """The columns of a block's rows in Arrow's types."""
    whole = {name: pa.int64() for name in ("n_a", "n_b", "n_groups", "n_links")}
    return pa.schema(list({"block": pa.string(), **whole, "groups": pa.string(), "links": pa.binary(), "a": pa.int32(),
                           "b": pa.int32(), "n": pa.int64(), "place": pa.int32(), "id": key}.items()))
