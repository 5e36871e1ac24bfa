"""Near names against comparing every account with every importer."""

from __future__ import annotations

import re
from functools import cache

import pytest

from harborline import catalog
from harborline.operators.matching import client_name_matches
from harborline.sources.parquet import read_table


def _edits(a: str, b: str) -> int:
    """Edit distance by the full matrix, in characters."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@cache
def _key(name: str | None) -> str:
    return re.sub(r"[\W_]", "", (name or "").upper())


def _all_pairs(accounts, importers) -> set[tuple[str, str, int]]:
    return {(a, c, _edits(a, c)) for a in set(map(_key, accounts)) - {""} for c in set(map(_key, importers)) - {""}
            if abs(len(a) - len(c)) <= 2 and _edits(a, c) <= 2}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_no_near_name_is_missed(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    got = [tuple(r) for r in catalog.client_name_matches(spark, root).collect()]
    accounts = [r[0] for r in read_table(spark, root, "ams_client_account").select("company_name").collect()]
    importers = [r[0] for r in read_table(spark, root, "ams_consignee").where("identifier IS NOT NULL").select("consignee_name").collect()]
    assert len(got) == len(set(got)) and set(got) == _all_pairs(accounts, importers)


def test_short_and_shifted_names(spark):
    names = ["A", "AB", "ABC", "ÄBC", "abcdefgh", "bcdefgh", "xabcdefg h", "abcdefghij", "cdefgh", "abdcefgh", "", None, "--", "hgfedcba"]
    accounts = spark.createDataFrame([(n,) for n in names], "company_name string")
    importers = spark.createDataFrame([(1, n) for n in names] + [(None, "ABCD")], "identifier bigint, consignee_name string")
    assert {tuple(r) for r in client_name_matches(importers, accounts).collect()} == _all_pairs(names, names)
