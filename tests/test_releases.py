"""A run is replaced delivery by delivery and release by release; readers never see a mix."""

from __future__ import annotations

import pytest

from harborline import schemas
from harborline.plans import releases
from harborline.session import work_path
from harborline.sources.parquet import read_table, read_tables

YEAR = "identifier IS NULL OR identifier >= 20200000000000000"


@pytest.fixture(scope="module")
def feed(spark, small):
    tables = read_tables(spark, small)
    return {"all": tables, "new": {t: df.where(YEAR) for t, df in tables.items()},
            "past": {t: df.where(f"NOT ({YEAR})") for t, df in tables.items()},
            "outdated": {t: df.where(f"({YEAR}) AND identifier % 2 = 0").unionAll(df.where(f"({YEAR}) AND identifier % 2 = 0"))
                         for t, df in tables.items()},
            "countries": read_table(spark, small, schemas.COUNTRY_OVERRIDE_TABLE)}


def test_bills_in_two_deliveries_are_refused(spark, feed):
    root = work_path(spark, "lake")
    releases.publish_release(spark, {"a": feed["past"]}, feed["countries"], root, "All")
    with pytest.raises(releases.BillsInTwoDeliveries, match="'a' and 'b'"):
        releases.replace_delivery(spark, "b", feed["past"], feed["countries"], root, "All")
    assert releases.releases(spark, root, "All") == [1]


def test_two_publications_at_once_do_not_overwrite_each_other(spark, feed):
    root = work_path(spark, "lake")
    with pytest.raises(FileNotFoundError, match="no release"):
        releases.read_release(spark, root, "All")
    releases._commit(spark, root, "All", (), "a", 1)
    with pytest.raises(Exception, match="(?i)exist"):
        releases._commit(spark, root, "All", (), "b", 1)
    assert releases.release(spark, root, "All").summaries == "a"
