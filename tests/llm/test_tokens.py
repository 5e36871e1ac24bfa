"""Encoding, decoding and packing against the tokenizer libraries themselves."""

from __future__ import annotations

import base64
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from harborline.llm import byte_pairs, packing

ODD = ["", None, " ", "  a", "a  b \n c\x1c d\x85 e", "\x1c x", "a" * 5001, "ab" * 3000, "日本語テキスト", "don't  \t\n",
       "<|endoftext|> x", "é" * 77 + " 　 b", "\n\n a", "x ", "x ", "😀👍🏽 12 345"]


def _folder():
    return os.environ["TOKENIZER_DIR"]


def _tiktoken(file):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(os.path.join(_folder(), file), "rb"))}
    return tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})


def _random_texts():
    rng = random.Random(4)
    return ["".join(rng.choice("abcdeé的 \n'.,!0192 tTs😀") for _ in range(rng.randrange(80))) for _ in range(300)]


def test_ids_equal_tiktoken_and_decode_to_the_text(spark):
    path = os.path.join(_folder(), "byte_bpe_multi_50k.tiktoken")
    encode, decode = byte_pairs.encoder(spark, path), byte_pairs.decoder(spark, path)
    rows = spark.createDataFrame([(t, 1) for t in ODD + _random_texts()], "text string, ids int")
    own = _tiktoken("byte_bpe_multi_50k.tiktoken")
    got = rows.select("text", encode("text").alias("found")).withColumn("back", decode("found")).collect()
    assert len(got) == rows.count()
    for r in got:
        assert r.found == own.encode_ordinary(r.text or "")
        assert bytes(r.back) == (r.text or "").encode()
    assert rows.limit(0).select(encode("text")).count() == 0


def test_pieces_equal_the_tokenizer_and_fill_sequences_without_gaps(spark):
    texts = ODD + _random_texts() + ["word salad " * n for n in (5, 400, 700, 2000)]
    rows = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id int, text string, piece int")
    got = packing.pack(rows, os.path.join(_folder(), "byte_bpe_50k.tiktoken"), end_id=2, size=256).collect()
    tokenizer = Tokenizer.from_file(os.path.join(_folder(), "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for r in got:
        by_document[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for i, t in enumerate(texts):
        ids, at = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], 0
        for n, r in enumerate(sorted(by_document[i], key=lambda r: r.piece)):
            assert (r.piece, r.start) == (n, at)
            assert n == 0 or r.length == 256
            assert r.ids_crc32 == zlib.crc32(np.array(ids[at:at + r.length], "<u4").tobytes())
            at += r.length
        assert at == len(ids)
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256


@pytest.mark.parametrize("seed", range(4))
def test_a_plan_holds_every_piece_in_nearly_the_fewest_sequences(seed):
    rng = np.random.default_rng(seed)
    lengths = rng.integers(1, 257, 5000) if seed else np.repeat([256, 100, 3], [10, 3000, 50])
    histogram = np.bincount(lengths, minlength=257)
    held = np.zeros(257, dtype=int)
    sequences = 0
    for pattern, times in packing.plan(histogram):
        assert sum(pattern) <= 256
        sequences += times
        for n in pattern:
            held[n] += times
    assert (held == histogram).all()
    fewest = -(-lengths.sum() // 256) if seed else 10 + 1500
    assert sequences <= fewest * 1.02 + 1


def test_no_documents_give_no_pieces(spark):
    rows = spark.createDataFrame([], "doc_id int, text string")
    assert packing.pack(rows, os.path.join(_folder(), "byte_bpe_50k.tiktoken"), end_id=2).count() == 0


def test_memory_of_words_is_bounded(monkeypatch):
    monkeypatch.setattr(byte_pairs, "REMEMBERED", 20_000)
    with open(os.path.join(_folder(), "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        codec = byte_pairs.Codec(f.read())
    own = _tiktoken("byte_bpe_multi_50k.tiktoken")
    for i in range(20):
        texts = [f"{i}x{j}" * 200 for j in range(5)] + [" ".join(f"w{i}{j}" for j in range(50))]
        ids = codec.encode(texts)
        assert [np.frombuffer(x, "<i4").tolist() for x in ids] == [own.encode_ordinary(t) for t in texts]
        assert codec.decode([np.frombuffer(x, "<i4") for x in ids]) == [t.encode() for t in texts]
        assert codec._ids.size < 60_000 and max(map(len, codec._ids)) <= byte_pairs.LONGEST


def test_a_full_memory_keeps_the_words_in_use(monkeypatch):
    monkeypatch.setattr(byte_pairs, "REMEMBERED", 20_000)
    codec = byte_pairs.Codec(byte_pairs.read_ranks(os.path.join(_folder(), "byte_bpe_multi_50k.tiktoken")))
    queried, encoded = [], codec._encoded
    monkeypatch.setattr(codec, "_encoded", lambda words: queried.extend(words) or encoded(words))
    for i in range(20):
        codec.encode(["x common " + " ".join(f"w{i}v{j}" for j in range(50))])
    assert queried.count(" common") == 1
