"""The main text of web pages, on example pages that were not learned from and on odd ones."""

from __future__ import annotations

import pytest

from harborline.llm import html_text, sample_pages

TEXT = "This is the first paragraph, and it says something."


@pytest.fixture(scope="module")
def model():
    return html_text.fit(sample_pages.labelled_pages())


def test_unseen_pages_give_their_main_text(model):
    pages = sample_pages.labelled_pages(300, seed=77)
    assert sum(model.extract(html) == text for html, text in pages) >= 0.97 * len(pages)


def test_other_parts_of_a_page_are_left_out(model):
    # The page is made up for this test.
    html = f"""<html><head><title>Site</title><style>p {{}}</style></head><body>
    <div class="cookie-banner">We use cookies to make this site better.</div>
    <nav><a href="/">Home</a> <a href="/a">About us</a></nav>
    <article><h1>A&nbsp;title &amp; more</h1><p>{TEXT}<script>var a = "<p>no</p>";</script>
    <p>Second  <b>one</b><br>here<div class="ad">Buy now, it is cheap.</div><p>Third<!-- not this --></article>
    <section class="comments"><h2>Comments</h2><div class="comment"><p>I liked it a lot, thanks.</p></div></section>
    <aside><h3>Related</h3><p>Other stories, here.</p></aside><form><label>Mail</label><input></form>
    <footer>&copy; Us</footer>"""
    assert model.extract(html) == f"A title & more\n{TEXT}\nSecond one here\nThird"


def test_line_breaks_are_white_space_and_broken_markup_ends_somewhere(model):
    assert model.extract(f"<article><p>one<br>{TEXT}") == f"one {TEXT}"
    assert model.extract("<div>" * 5000 + TEXT) == TEXT
    assert model.extract(f"<ul><li>{TEXT}<li>{TEXT}</b></ul></i><p>{TEXT}") == "\n".join([TEXT] * 3)


def test_chain_probabilities_equal_those_of_all_labellings():
    import itertools

    import numpy as np

    rng = np.random.default_rng(1)
    own, steps, joined = rng.normal(size=(4, 1)), rng.normal(size=(2, 2, 2)), np.array([[0], [1], [0], [1]])
    main, expected = html_text._expected(own, np.ones((4, 1), bool), joined, steps)
    weights, sums, moves = 0.0, np.zeros(4), np.zeros((2, 2, 2))
    for labels in itertools.product((0, 1), repeat=4):
        pairs = [(joined[t, 0], labels[t - 1], labels[t]) for t in range(1, 4)]
        w = np.exp(sum(own[t, 0] * labels[t] for t in range(4)) + sum(steps[p] for p in pairs))
        weights, sums = weights + w, sums + w * np.array(labels)
        for p in pairs:
            moves[p] += w
    assert np.allclose(main[:, 0], sums / weights) and np.allclose(expected, moves / weights)


def test_null_empty_and_repeated_rows(spark, model):
    extract = html_text.extractor(spark, model)
    rows = spark.createDataFrame([(1, None), (2, ""), (3, f"<p>{TEXT}"), (3, f"<p>{TEXT}"), (None, "<br>")], "text int, html string")
    got = sorted(r.main for r in rows.select(extract("html").alias("main")).collect())
    assert got == ["", "", "", TEXT, TEXT]
    assert rows.limit(0).select(extract("html")).count() == 0
