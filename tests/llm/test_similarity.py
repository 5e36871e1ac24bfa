"""Similarity operators against brute force on small built rows."""

from __future__ import annotations

import random

import numpy as np

from harborline.llm import near_texts, near_vectors, neighbours


def _components(links, nodes):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


def test_similar_texts_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_texts, "TILE", 16)
    rng = random.Random(2)
    words = [f"w{i}" for i in range(400)]
    texts = {}
    for group in range(12):
        base = [rng.choice(words) for _ in range(rng.randrange(20, 150))]
        for _ in range(rng.choice([1, 2, 5, 40])):
            copy = list(base)
            for _ in range(rng.randrange(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts[len(texts)] = " ".join(copy)
    for t in (None, "", "!!", "one two", "One, two!", "long " * 20000, texts[0], texts[0]):
        texts[len(texts)] = t
    sets = {}
    for i, t in texts.items():
        w = near_texts._WORD.findall((t or "").lower())
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()
    links = [(a, b) for a in sets for b in range(a) if sets[a] and sets[b]
             and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    label = _components(links, sets)
    rows = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id int, text string, class string")
    got = {r.doc_id: r for r in near_texts.join_similar(rows).collect()}
    assert len(got) == len(texts)
    for i, r in got.items():
        assert (r.group_id, r.n_links, r.kept) == (label[i], sum(i in p for p in links), label[i] == i)


def _vectors(rng):
    unit = rng.normal(size=(60, 8))
    rows = [(i, v.tolist(), int(i % 2)) for i, v in enumerate(unit)]
    for i in range(60, 260):
        rows.append((i, (unit[i % 7] + rng.normal(size=8) * 0.1).tolist(), int(i % 3 % 2)))
    rows += [(260, unit[0].tolist(), 0), (261, unit[0].tolist(), 0), (262, (unit[0] * 3).tolist(), 0)]
    odd = [(300, None, 0), (301, [0.0] * 8, 0), (302, [float("nan")] * 8, 0), (303, [1.0, None] + [0.0] * 6, 0),
           (304, [float("inf")] * 8, 0), (305, unit[0].tolist(), None), (306, [1.0, 2.0], 0)]
    return rows, odd


SCHEMA = "vec_id bigint, embedding array<double>, label int"


def test_near_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "TILE", (40, 40))
    rows, odd = _vectors(np.random.default_rng(3))
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows}
    label = {i: x for i, _, x in rows}
    links = [(a, b) for a in unit for b in unit if b < a and label[a] == label[b] and unit[a] @ unit[b] >= 0.93]
    expected = _components(links, [*unit, *(o[0] for o in odd)])
    got = {r.vec_id: r for r in near_vectors.near_duplicates(spark.createDataFrame(rows + odd, SCHEMA)).collect()}
    assert len(got) == len(rows) + len(odd)
    for i, r in got.items():
        assert (r.component_id, r.n_links, r.kept) == (expected[i], sum(i in p for p in links), expected[i] == i)


def test_rounding_bounds_never_hide_a_link():
    rng = np.random.default_rng(8)
    a = rng.normal(size=(200, 16))
    b = a + rng.normal(size=a.shape) * 0.35
    a, b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (a, b))
    assert (near_vectors.linked(a, b, 0.93) == (a @ b.T >= 0.93)).all()


def test_nearest_vectors_find_nine_of_ten_and_score_exactly(spark):
    rows, odd = _vectors(np.random.default_rng(5))
    table = spark.createDataFrame(rows + odd, SCHEMA)
    got = neighbours.nearest(table, table.where("vec_id % 10 = 0"), k=10, list_rows=20).collect()
    points = {i: np.array(v) for i, v, _ in [*rows, odd[5]]}
    found = 0
    queries = [i for i in points if i % 10 == 0]
    assert {r.query_id for r in got} == set(queries)
    for q in queries:
        gap = {i: float(np.sqrt(((v - points[q]) ** 2).sum())) for i, v in points.items() if i != q}
        true = sorted(gap, key=lambda i: (gap[i], i))[:10]
        mine = sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(1, 11))
        assert [(r.score, r.vec_id) for r in mine] == sorted((r.score, r.vec_id) for r in mine)
        assert all(abs(r.score - gap[r.vec_id]) < 1e-12 for r in mine)
        found += len(set(true) & {r.vec_id for r in mine})
    assert found >= 0.9 * 10 * len(queries)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_vectors.near_duplicates(empty).count() == 0
    assert neighbours.nearest(empty, empty).count() == 0
    assert near_texts.join_similar(spark.createDataFrame([], "doc_id int, text string")).count() == 0
