"""Amendments and deletions leave one header per bill."""

from __future__ import annotations

import pytest

from harborline import catalog
from harborline.operators.cleaning import clean_header
from harborline.sources.parquet import read_table


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_the_standing_versions_of_each_bill(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    cleaned = clean_header(read_table(spark, root, "ams_header"))
    versions = {}
    for row in set(map(tuple, cleaned.collect())):
        versions.setdefault(row[0], []).append(row)
    status = cleaned.columns.index("record_status_indicator")
    standing = {}
    for bill, rows in versions.items():
        if all(r[status] != "Deleted" for r in rows):
            standing[bill] = [r for r in rows if r[status] == "Amended"] or rows
    got = catalog.current_shipments(spark, root)
    assert got.columns == [*cleaned.columns, "standing_versions"]
    rows = got.collect()
    assert len(rows) == len(standing) == len({r.identifier for r in rows})
    assert all(tuple(r)[:-1] in standing[r.identifier] and r.standing_versions == len(standing[r.identifier]) for r in rows)
