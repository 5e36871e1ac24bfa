"""The latest-record table: order, ties, bad dates, replays and batching."""

from __future__ import annotations

import datetime as dt

import pytest

from harborline import schemas
from harborline.plans.upsert import read_latest_billgen, upsert_billgen
from harborline.session import work_path

# Made-up bill-of-lading records: several versions of bill 1, a tie on bill 2, bad dates on bill 3,
# a record without identifier.
ROWS = [
    (1, "M1", "H1", None, "V1", "H", "X1", "2019-03-01", "2019-03-02"),
    (1, "M1", "H1b", None, "V1", "H", "X1", "2019-03-05", "2019-03-02"),
    (1, "M1", "H1c", None, "V1", "H", "X1", "2019-02-01", "2019-04-30"),
    (2, "M2", "A", None, "V2", "H", "X2", "2019-05-05", "2019-05-06"),
    (2, "M2", "B", None, "V2", "H", "X2", "2019-05-05", "2019-05-06"),
    (3, "M3", None, None, "V3", "M", "X3", "n/a", "2020-02-30"),
    (3, "M3", "late", None, "V3", "M", "X3", "2019-1-1", "2019-01-01"),
    (None, "M9", None, None, None, None, None, "2019-01-01", "2019-01-01"),
]


def _merge(spark, batches, buckets=8):
    path = work_path(spark, "upsert-test")
    touched = [upsert_billgen(spark, path, spark.createDataFrame(rows, schemas.schema("ams_billgen")), buckets)
               for rows in batches]
    return path, {tuple(r) for r in read_latest_billgen(spark, path).collect()}, touched


def test_latest_record_per_bill(spark):
    _, table, _ = _merge(spark, [ROWS])
    by_key = {r[0]: r for r in table}
    assert set(by_key) == {1, 2, 3}
    assert by_key[1][2] == "H1c" and by_key[1][8] == dt.date(2019, 4, 30)
    assert by_key[2][2] in {"A", "B"}
    assert by_key[3][2] == "late" and by_key[3][7] is None and by_key[3][8] == dt.date(2019, 1, 1)


def test_batching_order_and_replay_do_not_matter(spark):
    _, once, _ = _merge(spark, [ROWS])
    _, split, _ = _merge(spark, [ROWS[5:], ROWS[:2], ROWS[2:5]])
    assert split == once
    _, replayed, _ = _merge(spark, [ROWS, ROWS[3:5], ROWS])
    assert replayed == once
    _, single_bucket, _ = _merge(spark, [ROWS], buckets=1)
    assert single_bucket == once


def test_a_merge_rewrites_only_the_buckets_it_touches(spark):
    path, _, touched = _merge(spark, [ROWS, ROWS[3:5]], buckets=64)
    assert touched[0] == sorted(set(touched[0])) and len(touched[0]) == 3
    assert len(touched[1]) == 1
    assert upsert_billgen(spark, path, spark.createDataFrame([ROWS[-1]], schemas.schema("ams_billgen"))) == []


def test_merges_after_a_killed_first_one_and_refuses_other_buckets(spark, small, tmp_path):
    from harborline.sources.parquet import read_table

    path = str(tmp_path / "latest")
    raw = read_table(spark, small, "ams_billgen")
    upsert_billgen(spark, path, raw.where("identifier IS NULL"))
    assert read_latest_billgen(spark, path).count() == 0
    (tmp_path / "latest" / "_temporary").mkdir(parents=True)  # what a merge that was killed leaves
    assert upsert_billgen(spark, path, raw, buckets=4)
    expected = raw.where("identifier IS NOT NULL").select("identifier").distinct().count()
    assert read_latest_billgen(spark, path).count() == expected
    with pytest.raises(ValueError, match="buckets"):
        upsert_billgen(spark, path, raw, buckets=5)
    assert read_latest_billgen(spark, path).count() == expected
