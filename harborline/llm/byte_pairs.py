"""Byte-level BPE encoding by DuckDB recursive queries, and decoding.

Every Spark task keeps a small in-process DuckDB with the merge table. The words
of a batch that the task has not met yet become strings of one character per token; a
recursive query joins neighbouring characters to the merge table and replaces each
word's pair of lowest rank, from the left, until nothing merges. Decoding takes the
bytes of every token from the vocabulary. Short words are remembered up to a
fixed size, so memory does not grow with the number of texts.
"""

from __future__ import annotations

import base64
import re
import tempfile
from collections.abc import Callable, Iterator
from functools import cache
from itertools import pairwise

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from harborline.llm.workers import ship, slices

#: The split pattern of the public byte-level vocabularies: each match is encoded alone.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A space before a visible character always begins a match of SPLIT, so texts
#: can be cut there first and the parts looked up whole.
_CUT = re.compile(r"(?= \S)")

#: Bytes that a worker remembers of words, and the longest one of them; a memory that is full
#: keeps only what the texts at hand use.
REMEMBERED, LONGEST = 80_000_000, 100
#: Bytes of new words per recursive query.
_ROWS = 500_000
#: The character of token 0. Characters from here on all take four bytes in UTF-8.
_FIRST = 0x10000

# A merge is the merged token followed by its pair, so the least one of a word has the lowest rank.
_ENCODE = """
WITH RECURSIVE s(w, word) USING KEY (w) AS (
  SELECT w, word FROM start
  UNION ALL
  SELECT w, replace(any_value(word), substring(min(merge), 2), substring(min(merge), 1, 1))
  FROM (SELECT w, word, unnest(t) || unnest(t[2:]) AS pair FROM (SELECT w, word, string_split(word, '') AS t FROM s))
    JOIN merges USING (pair)
  GROUP BY w)
SELECT word FROM s ORDER BY w
"""


def read_ranks(path: str) -> bytes:
    """The content of a .tiktoken rank file: one base64 token and its rank a line."""
    with open(path, "rb") as f:
        return f.read()


class _Memory(dict):
    """Results by word, up to about :data:`REMEMBERED` bytes; long words are left out."""

    size = 0

    def trim(self, new: list[str], used: set[str]) -> None:
        """Drop what is too long of the ``new`` words, and once full all but the ``used`` ones."""
        for word in new:
            if len(word) > LONGEST:
                del self[word]
            else:
                self.size += 150 + len(word) + len(self[word])
        if self.size > REMEMBERED:
            kept = {word: self[word] for word in used if word in self}
            self.clear()
            self.update(kept)
            self.size = sum([150 + len(k) + len(v) for k, v in kept.items()])


def _strings(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Strings of one character per token; string i holds the next ``lengths[i]`` tokens."""
    ends = 4 * np.cumsum([0, *lengths])
    characters = (ids + _FIRST).astype("<u4").tobytes().decode("utf-32-le").encode()
    return pa.StringArray.from_buffers(len(lengths), pa.py_buffer(ends.astype("i4")), pa.py_buffer(characters))


class Codec:
    """Encodes and decodes batches of texts inside one Python process."""

    def __init__(self, ranks: bytes) -> None:
        vocab = {base64.b64decode(token): int(rank)
                 for token, rank in (line.split() for line in ranks.splitlines() if line.strip())}
        merges = [(rank, left, right) for token, rank in vocab.items() for i in range(1, len(token))
                  if (left := vocab.get(token[:i])) is not None and (right := vocab.get(token[i:])) is not None]
        self._byte = np.array([vocab[bytes([i])] for i in range(256)])
        tokens = [None] * (max(vocab.values()) + 1)
        for token, rank in vocab.items():
            tokens[rank] = token
        self._tokens = pa.array(tokens, pa.large_binary())
        self._db = duckdb.connect(config={"threads": 1, "memory_limit": "200MB",
                                          "temp_directory": tempfile.mkdtemp(prefix="bpe-")})
        table = np.array(merges)
        rows = pa.table({"pair": _strings(table[:, 1:].ravel(), np.full(len(table), 2)),
                         "merge": _strings(table.ravel(), np.full(len(table), 3))})
        self._db.register("incoming", rows)
        self._db.execute("CREATE TABLE merges AS SELECT * FROM incoming")
        self._db.unregister("incoming")
        self._ids = _Memory()
        self._split = regex.compile(SPLIT)

    def _encoded(self, words: list[str]) -> dict[str, bytes]:
        """The ids of words that aren't cut any further."""
        found = {}
        for part in _portions([w.encode() for w in words]):
            letters = _strings(self._byte[np.frombuffer(b"".join(part), "u1")], np.array([len(w) for w in part]))
            self._db.register("start", pa.table({"w": np.arange(len(part), dtype="i4"), "word": letters}))
            merged = self._db.sql(_ENCODE).to_arrow_table().column(0).to_pylist()
            self._db.unregister("start")
            ids = (np.frombuffer("".join(merged).encode("utf-32-le"), "<u4") - _FIRST).astype("<u4").tobytes()
            at = 0
            for word, tokens in zip(part, merged, strict=True):
                found[word.decode()] = ids[at:at + 4 * len(tokens)]
                at += 4 * len(tokens)
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit numbers."""
        cut = [_CUT.split(text) for text in texts]
        used = set().union(*cut)
        new = [part for part in used if part not in self._ids]
        words = [[part] if part.lstrip(" ").isalpha() else self._split.findall(part) for part in new]
        ids = self._encoded(list(set().union(*words)))
        self._ids.update(zip(new, [b"".join([ids[w] for w in found]) for found in words], strict=True))
        encoded = [b"".join(map(self._ids.__getitem__, parts)) for parts in cut]
        self._ids.trim(new, used)
        return encoded

    def decode(self, sequences: list[np.ndarray]) -> list[bytes]:
        """The bytes that each sequence of ids stands for; an id outside the vocabulary is an error."""
        tokens = self._tokens.take(pa.array(np.concatenate([np.empty(0, "i4"), *sequences])))
        if tokens.null_count:
            raise ValueError("an id is not in the vocabulary")
        places = np.frombuffer(tokens.buffers()[1], "i8")[np.cumsum([0, *map(len, sequences)])].tolist()
        data = memoryview(tokens.buffers()[2] or b"")
        return [bytes(data[a:b]) for a, b in pairwise(places)]


def _portions(items: list[bytes]) -> Iterator[list[bytes]]:
    """Runs of the items of about _ROWS bytes each, which bounds the memory of a query."""
    part, size = [], 0
    for item in items:
        part.append(item)
        size += len(item)
        if size >= _ROWS:
            yield part
            part, size = [], 0
    if part:
        yield part


@cache
def _codec(ranks: bytes) -> Codec:
    """One codec a Python worker, kept between its tasks."""
    return Codec(ranks)


def _lists(values: list[bytes]) -> pa.Array:
    ends = np.cumsum([0, *(len(v) // 4 for v in values)]).astype("i4")
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(values), "<i4")))


def encoder(spark: SparkSession, ranks_path: str) -> Callable[[Column], Column]:
    """A column function from text to its array of token ids.

    Every text is encoded whole and without special tokens; their names in a text
    are ordinary text. Null and empty texts give an empty array.
    """
    ship(spark)
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_path))

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(ranks.value)
        for texts in batches:
            yield _lists([ids for part in slices(texts) for ids in codec.encode(part)])

    return encode


def codec(spark: SparkSession, ranks_path: str) -> Callable[[Column], Column]:
    """A column function from text to (``ids``, ``decoded``): its token ids, and the bytes that these stand for.

    Both in one step, so a task needs one worker only. Null and empty texts give empty ones.
    """
    ship(spark)
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_path))

    @F.arrow_udf("struct<ids: array<int>, decoded: binary>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(ranks.value)
        for texts in batches:
            ids, decoded = [], []
            for part in slices(texts):
                found = codec.encode(part)
                ids += found
                decoded += codec.decode([np.frombuffer(x, "<i4") for x in found])
            yield pa.StructArray.from_arrays([_lists(ids), pa.array(decoded, pa.binary())], ["ids", "decoded"])

    return both


def decoder(spark: SparkSession, ranks_path: str) -> Callable[[Column], Column]:
    """A column function from an array of token ids to the bytes they stand for.

    Null and empty arrays give no bytes; an id outside the vocabulary is an error.
    """
    ship(spark)
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_path))

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(ranks.value)
        for ids in batches:
            rows = [np.asarray(row.values, "i4") if row.is_valid else np.empty(0, "i4") for row in ids]
            yield pa.array([b for i in range(0, len(rows), 1000) for b in codec.decode(rows[i:i + 1000])], pa.binary())

    return decode
