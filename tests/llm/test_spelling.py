"""Spelling variants against comparing all words with all others."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from harborline.llm import spelling


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def _brute_force(words: list[str], least: int, times: int) -> dict:
    counts = {w: n for w, n in Counter(words).items() if n >= 2 and len(w) >= least}
    near = {w: [v for v in counts if _near(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= times * counts[w] else None

    def root(w: str) -> str:
        while form[w]:
            w = form[w]
        return w

    return {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


@pytest.mark.parametrize("longest_list", [10_000, 5])
def test_variants_equal_a_comparison_of_all_words(spark, monkeypatch, longest_list):
    monkeypatch.setattr(spelling, "LIST", longest_list)
    rng = random.Random(3)
    base = ["".join(rng.choices("abé", k=rng.randint(3, 8))) for _ in range(120)] + ["ß" * 300, "ß" * 301]
    words = [w for w in base for _ in range(rng.choice([1, 2, 3, 40, 900]))] + ["ß" * 300] * 2 + ["ß" * 301] * 2
    rows = spark.createDataFrame([(w,) for w in [*words, None, ""]], "word string")
    got = spelling.variants(rows, least=3).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in got} == _brute_force(words, 3, 10)
    assert len(got) == len({r.word for r in got})
    assert spelling.variants(rows.limit(0)).count() == 0


def test_words_are_whole_runs_of_latin_letters(spark):
    rows = spark.createDataFrame([(1, "Überall überall-THERMOMETER9thermos x", 5), (None, None, 5), (2, "", 5)],
                                 "doc_id int, text string, word int")
    assert sorted(r.word for r in spelling.words(rows).collect()) == ["thermometer", "thermos", "Überall", "überall"]
