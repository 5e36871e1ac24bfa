"""Every job that has check SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from harborline import catalog
from tests.compare import SQL_DIR, assert_same_rows, sql_text

NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_on_medium_tables(spark, medium, name):
    assert_same_rows(getattr(catalog, name)(spark, medium), medium, sql_text(name))


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_on_odd_tables(spark, odd, name):
    assert_same_rows(getattr(catalog, name)(spark, odd), odd, sql_text(name))
