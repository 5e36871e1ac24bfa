"""Column builders on small built rows, including awkward values."""

from __future__ import annotations

import datetime as dt

import pytest

from harborline.functions import (contains_word, hs_chapter, kilograms, match_key, name_key,
                                  strict_date, to_kilograms, trimmed_or_null, words)
from harborline.functions.dates import month_index, previous_month


def _one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("out")).first()["out"]


def test_kilograms_converts_only_exact_pounds(spark):
    rows = [(2204, "Pounds"), (2204, "POUNDS"), (2204, "Pounds "), (100, "Kilograms"), (None, "Pounds"),
            (5, None), (7, "Metric Ton")]
    df = spark.createDataFrame(rows, "weight int, weight_unit string")
    out = to_kilograms(df, "weight", "weight_unit").collect()
    assert out[0]["weight"] == pytest.approx(2204 / 2.2046) and out[0]["weight_unit"] == "Kilograms"
    assert [r["weight"] for r in out[1:4]] == [2204.0, 2204.0, 100.0]
    assert [r["weight_unit"] for r in out[1:4]] == ["POUNDS", "Pounds ", "Kilograms"]
    assert out[4]["weight"] is None and out[4]["weight_unit"] == "Kilograms"
    assert (out[5]["weight"], out[5]["weight_unit"]) == (5.0, None)
    assert (out[6]["weight"], out[6]["weight_unit"]) == (7.0, "Metric Ton")


def test_kilograms_twice_equals_once(spark):
    df = spark.createDataFrame([(2204, "Pounds"), (3, "POUNDS"), (None, None)], "weight int, weight_unit string")
    once = to_kilograms(df, "weight", "weight_unit")
    assert once.collect() == to_kilograms(once, "weight", "weight_unit").collect()


@pytest.mark.parametrize("text, expected", [
    ("2019-03-04", dt.date(2019, 3, 4)), ("2020-02-29", dt.date(2020, 2, 29)),
    ("2020-02-30", None), ("2019-3-4", None), ("2019-03-04 10:00:00", None), ("20190304", None),
    ("n/a", None), ("", None), (" 2019-03-04", None), ("2019-03-04 ", None), (None, None), ("2019-13-01", None),
])
def test_strict_date(spark, text, expected):
    assert _one(spark, strict_date("v"), text) == expected


def test_month_helpers(spark):
    assert _one(spark, previous_month("v"), "2019-01") == "2018-12"
    assert _one(spark, month_index("v"), "2019-01") - _one(spark, month_index("v"), "2018-11") == 2


@pytest.mark.parametrize("raw, key", [
    ("  Silverline   Hardware Inc. ", "SILVERLINE HARDWARE INC."), ("a\tb", "A B"), ("   ", None), ("", None),
    (None, None), ("Café Ünïcode 株式会社", "CAFÉ ÜNÏCODE 株式会社"),
])
def test_name_key(spark, raw, key):
    assert _one(spark, name_key("v"), raw) == key


def test_match_key(spark):
    assert _one(spark, match_key("v"), "D & H Canada, Inc.") == "DHCANADAINC"
    assert _one(spark, match_key("v"), "...") is None
    assert _one(spark, match_key("v", empty_as_null=False), "...") == ""


@pytest.mark.parametrize("code, chapter", [
    ("852962", "85"), ("8529.62", "85"), ("8529620000", "85"), ("52962", None), (None, None), ("HS 940322", "94"),
])
def test_hs_chapter(spark, code, chapter):
    assert _one(spark, hs_chapter("v"), code) == chapter


@pytest.mark.parametrize("text, hit", [
    ("CERAMIC TILES", True), ("tiles, floor", True), ("TILESET", False), ("MOSAICTILES", False),
    ("TILES9", False), ("(TILES)", True), ("TILES", True), (None, None),
])
def test_contains_word(spark, text, hit):
    assert _one(spark, contains_word("v", "tiles"), text) == hit


def test_words_and_trim(spark):
    assert _one(spark, words("v"), "Ceramic tiles, 20x20cm; ÉTÉ") == ["CERAMIC", "TILES", "X", "CM", "ÉTÉ"]
    assert _one(spark, trimmed_or_null("v"), "  x y  ") == "x y"
    assert _one(spark, trimmed_or_null("v"), "   ") is None
