"""Compare a Spark result with the rows of a DuckDB query, as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "harborline" / "sql"

TABLES = ("ams_header", "ams_consignee", "ams_cargodesc", "ams_container", "ams_hazmat",
          "ams_hazmatclass", "ams_marksnumbers", "ams_notifyparty", "ams_shipper", "ams_tariff",
          "ams_billgen", "ams_country_override", "ams_client_account")


def sql_text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v
    return v


def normalized(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same_rows(df, root: str, sql: str, digits: int = 9) -> None:
    """Spark DataFrame ``df`` holds the same multiset of rows as ``sql`` over ``root``.

    Floats are compared to ``digits`` significant digits, since sums depend on order.
    """
    cols, expected = duckdb_rows(root, sql)
    assert df.columns == cols, (df.columns, cols)
    got = [tuple(r) for r in df.collect()]
    g, e = normalized(got, digits), normalized(expected, digits)
    if g != e:
        missing = list((e - g).items())[:5]
        extra = list((g - e).items())[:5]
        raise AssertionError(f"{len(got)} rows vs {len(expected)} expected; "
                             f"missing {missing}; unexpected {extra}")


def same_rows(a, b, digits: int = 9) -> bool:
    """Whether two DataFrames hold the same columns and the same multiset of rows."""
    return a.columns == b.columns and normalized(a.collect(), digits) == normalized(b.collect(), digits)
