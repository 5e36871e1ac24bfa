"""Token alignment against a plain walk along both token lists."""

from __future__ import annotations

import os
import sys
from collections import Counter
from hashlib import sha256

import sentencepiece
from tokenizers import Tokenizer

from harborline.llm import alignment

ODD = [None, "", " ", "  ", "a", " a", "a ", "a  b \n c\x1c d\x85 e", "don't\t\n", "日本語 テキスト é", "x▁y", "</s> <unk> <|endoftext|>",
       "a\x00b", "😀👍🏽 12 345", "é" * 50, "\n\n a", "word word words", "word word words", "a᠎  b", "q" * 3000, "\r\n  - x  y  "]


def _walk(a: list[tuple[int, bytes]], b: list[tuple[int, bytes]]) -> tuple[list[tuple[int, int]], str]:
    """All links between the tokens, and the groups."""
    links, groups = [], []
    i = k = at_a = at_b = 0
    ids_a, ids_b = [], []
    while i < len(a) or k < len(b):
        if at_a <= at_b:
            at_a, i = at_a + len(a[i][1]), i + 1
            ids_a.append(a[i - 1][0])
            new_b = False
        else:
            at_b, k = at_b + len(b[k][1]), k + 1
            ids_b.append(b[k - 1][0])
            new_b = True
        start_a, start_b = at_a - len(a[i - 1][1]), at_b - (len(b[k - 1][1]) if k else 0)
        if k and ids_b and (new_b or start_a < at_b) and max(start_a, start_b) < min(at_a, at_b):
            links.append((a[i - 1][0], b[k - 1][0]))
        if at_a == at_b:
            groups.append(f"{','.join(map(str, ids_a))}|{','.join(map(str, ids_b))}")
            ids_a, ids_b = [], []
    return links, ";".join(groups)


def test_alignment_equals_a_plain_walk(spark):
    folder = os.environ["TOKENIZER_DIR"]
    files = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    byte_level, pieces = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    byte_level.encode_special_tokens = True
    alphabet = alignment._byte_alphabet()

    def piece(i: int) -> bytes:
        name = pieces.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode()

    expected, total = [], Counter()
    for text in ODD:
        a = [(i, bytes(alphabet[c] for c in byte_level.id_to_token(i)))
             for i in byte_level.encode(f" {text}", add_special_tokens=False).ids] if text else []
        b = [(i, piece(i)) for i in pieces.encode(text)] if text else []
        if b"".join(x for _, x in a) != b"".join(x for _, x in b):
            a = b = []
        links, groups = _walk(a, b)
        total.update(links)
        expected.append((len(a), len(b), links, groups))
    best = {b: max(n for (_, other), n in total.items() if other == b) for _, b in total}
    rows = [(i, len(groups) and groups.count(";") + 1, a, b, len(links), sum(total[x] == best[x[1]] for x in links),
             sum(total[x] for x in links), groups) for i, (a, b, links, groups) in enumerate(expected)]

    documents = spark.createDataFrame([(i, t, 0) for i, t in enumerate(ODD)], "doc_id int, text string, block int").repartition(3)
    columns = ["doc_id", "n_groups", "n_a", "n_b", "n_links", "n_best", "count_sum", "groups"]
    assert sorted(map(tuple, alignment.align(documents, *files).select(columns).collect())) == rows
    digests = {r.doc_id: r.groups for r in alignment.align(documents, *files, digest=True).collect()}
    assert digests == {r[0]: sha256(r[-1].encode()).hexdigest() if r[-1] else "" for r in rows}
    assert alignment.align(documents.limit(0), *files).count() == 0


def test_blocks_do_not_change_the_result(spark, monkeypatch):
    folder = os.environ["TOKENIZER_DIR"]
    files = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    aligner = alignment.Aligner(open(files[0], encoding="utf-8").read(), open(files[1], "rb").read())
    words = ["one", "two", "größer", "x", "日本"]
    together = aligner.align(words)
    for word, result in zip(words, together, strict=True):
        alone = aligner.align([word])[0]
        assert alone[:4] == result[:4] and alone[4].tolist() == result[4].tolist()


def test_tokens_are_not_handled_one_by_one():
    folder = os.environ["TOKENIZER_DIR"]
    files = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    aligner = alignment.Aligner(open(files[0], encoding="utf-8").read(), open(files[1], "rb").read())
    calls = Counter()
    sys.setprofile(lambda frame, event, argument: calls.update([event]))
    try:
        found = aligner.align(["0123456789" * 30] * 50)
    finally:
        sys.setprofile(None)
    assert calls["call"] + calls["c_call"] < sum(n_a for _, n_a, *_ in found)
