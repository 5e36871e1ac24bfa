"""Approximate reports stay within their stated error of exact answers."""

from __future__ import annotations

import math

import pytest

from harborline import catalog
from tests.compare import duckdb_rows

NAME_KEY = "NULLIF(upper(trim(regexp_replace({c}, '\\s+', ' ', 'g'))), '')"


@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_approx_distinct_consignees(spark, request, folder):
    medium = request.getfixturevalue(folder)
    got = {(r[0], r[1]): r[2] for r in catalog.approx_distinct_consignees(spark, medium).collect()}
    _, exact = duckdb_rows(medium, f"""
        SELECT h.foreign_port_of_lading, strftime(h.actual_arrival_date, '%Y-%m'), count(DISTINCT k)
        FROM ams_header h JOIN (SELECT identifier, {NAME_KEY.format(c='consignee_name')} AS k FROM ams_consignee) c
          ON h.identifier = c.identifier
        WHERE h.identifier IS NOT NULL AND k IS NOT NULL GROUP BY 1, 2""")
    assert len(got) == len(exact)
    for port, month, n in exact:
        est = got[(port, month)]
        assert est == n if n < 100 else abs(est - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_approx_weight_quantiles_rank_bound(spark, request, folder):
    medium = request.getfixturevalue(folder)
    got = {r["foreign_port_of_lading"]: r for r in catalog.approx_weight_quantiles(spark, medium).collect()}
    _, rows = duckdb_rows(medium, """
        SELECT foreign_port_of_lading, list_sort(list(w)) FROM (
          SELECT foreign_port_of_lading,
                 CASE WHEN weight_unit = 'Pounds' THEN weight / 2.2046e0 ELSE CAST(weight AS DOUBLE) END AS w
          FROM ams_header) WHERE w IS NOT NULL GROUP BY 1""")
    assert len(rows) == len(got)
    for port, weights in rows:
        r, n = got[port], len(weights)
        assert r["rows"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            positions = [i + 1 for i, w in enumerate(weights) if math.isclose(w, r[col], rel_tol=1e-12)]
            assert any(abs(p - target) <= 0.01 * n + 1e-9 for p in positions), (port, col)


@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_approx_top_descriptions_thresholds(spark, request, folder):
    medium = request.getfixturevalue(folder)
    got = {r[0]: r[1] for r in catalog.approx_top_descriptions(spark, medium).collect()}
    _, rows = duckdb_rows(medium, f"""
        SELECT k, count(*) FROM (SELECT {NAME_KEY.format(c='description_text')} AS k FROM ams_cargodesc)
        WHERE k IS NOT NULL GROUP BY k""")
    total = sum(n for _, n in rows)
    counts = dict(rows)
    for k, n in counts.items():
        if n >= 0.01 * total:
            assert k in got and abs(got[k] - n) <= 0.001 * total
        if n < 0.005 * total:
            assert k not in got
