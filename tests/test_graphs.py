"""Graph jobs against brute-force answers on built rows and on the small tables."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from harborline import catalog
from harborline.operators.graphs import consignee_entity_resolution, party_network_rank
from tests.compare import duckdb_rows

CONSIGNEE_DDL = ("identifier bigint, consignee_name string, consignee_address_1 string, consignee_address_2 string, "
                 "consignee_address_3 string, consignee_address_4 string, city string, state_province string, "
                 "zip_code string, country_code string, contact_name string, comm_number_qualifier string, "
                 "comm_number string")


def _row(i, name, addr, zip_code):
    return (i, name, addr, None, None, None, None, None, zip_code, None, None, None, None)


def test_entity_resolution_links_names_through_shared_addresses(spark):
    # Made-up companies: a chain A-B-C through two addresses, a lone D, a NULL zip that links nothing.
    rows = [_row(1, "Acme Ltd.", "1 Main St", "10001"), _row(2, "ACME LTD", "1 main st.", "10001"),
            _row(3, "Acme Holdings", "1 Main St", "10001"), _row(4, "Acme Holdings", "9 Side Rd", "20002"),
            _row(5, "Bolt & Co", "9 Side Rd", "20002"), _row(6, "Delta", "9 Side Rd", None),
            _row(None, "Ghost", "1 Main St", "10001"), _row(7, "   ", "1 Main St", "10001"),
            _row(8, "Bolt & Co", None, None), _row(8, "Bolt & Co", None, None)]
    out = {r["name_key"]: (r["entity_id"], r["entity_bills"])
           for r in consignee_entity_resolution(spark.createDataFrame(rows, CONSIGNEE_DDL)).collect()}
    assert out == {"ACMELTD": ("ACMEHOLDINGS", 6), "ACMEHOLDINGS": ("ACMEHOLDINGS", 6),
                   "BOLTCO": ("ACMEHOLDINGS", 6), "DELTA": ("DELTA", 1)}


def _power_iteration(nodes, edges, d=0.85, rounds=500):
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = defaultdict(float)
    for (s, c), w in edges.items():
        out[s] += w
    r = np.full(n, 1.0 / n)
    for _ in range(rounds):
        nxt = np.full(n, (1 - d) / n)
        dangling = sum(r[idx[v]] for v in nodes if out[v] == 0)
        nxt += d * dangling / n
        for (s, c), w in edges.items():
            nxt[idx[c]] += d * r[idx[s]] * w / out[s]
        r = nxt
    return {v: r[idx[v]] for v in nodes}


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_network_rank_is_the_pagerank_fixed_point(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = {(r[0], r[1]): r[2] for r in catalog.party_network_rank(spark, root).collect()}
    key = "NULLIF(upper(trim(regexp_replace({c}, '\\s+', ' ', 'g'))), '')"
    _, nodes = duckdb_rows(root, f"""
        SELECT DISTINCT 'shipper', {key.format(c='notify_party_name')} AS k FROM ams_shipper WHERE k IS NOT NULL
        UNION SELECT DISTINCT 'consignee', {key.format(c='consignee_name')} AS k FROM ams_consignee WHERE k IS NOT NULL""")
    _, edges = duckdb_rows(root, f"""
        SELECT s.k, c.k, count(DISTINCT s.identifier) FROM
          (SELECT identifier, {key.format(c='notify_party_name')} AS k FROM ams_shipper) s JOIN
          (SELECT identifier, {key.format(c='consignee_name')} AS k FROM ams_consignee) c ON s.identifier = c.identifier
        WHERE s.k IS NOT NULL AND c.k IS NOT NULL GROUP BY 1, 2""")
    node_list = [tuple(n) for n in nodes]
    weights = {(("shipper", s), ("consignee", c)): w for s, c, w in edges}
    expected = _power_iteration(node_list, weights)
    assert set(got) == set(expected)
    assert sum(got.values()) == pytest.approx(1.0)
    for v, r in expected.items():
        assert got[v] == pytest.approx(r, rel=1e-4)


def test_entity_weight_counts_each_bill_once_per_company(spark):
    from harborline import schemas
    from harborline.operators.graphs import entity_weight

    # Made-up companies and shipments: bill 1 names both spellings of one company.
    rows = [_row(1, "Acme Ltd.", "1 Main St", "10001"), _row(1, "ACME HOLDINGS", "1 Main St", "10001"),
            _row(2, "Acme Holdings", "1 Main St", "10001"), _row(3, "Delta", "5 Dock Rd", "30003"),
            _row(4, "Delta", None, None)]
    consignee = spark.createDataFrame(rows, CONSIGNEE_DDL)
    header_cols = schemas.columns("ams_header")

    def header_row(ident, weight, unit):
        r = [None] * len(header_cols)
        r[header_cols.index("identifier")], r[header_cols.index("weight")] = ident, weight
        r[header_cols.index("weight_unit")] = unit
        return tuple(r)

    header = spark.createDataFrame([header_row(1, 100, "Kilograms"), header_row(1, 100, "Kilograms"),
                                    header_row(2, 2204, "Pounds"), header_row(3, None, None)],
                                   schemas.schema("ams_header"))
    out = {r["entity_id"]: tuple(r)[1:] for r in
           entity_weight(consignee, header, consignee_entity_resolution(consignee)).collect()}
    assert out["ACMEHOLDINGS"][:2] == (2, 2)
    assert out["ACMEHOLDINGS"][2] == pytest.approx(200 + 2204 / 2.2046)
    assert out["DELTA"] == (1, 2, None)


def _components(pairs):
    """Brute force: repeatedly give both ends of a link the smaller label."""
    label = {n: n for p in pairs for n in p}
    while any(label[a] != label[b] for a, b in pairs):
        for a, b in pairs:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_a_long_chain_resolves_in_few_rounds(spark, monkeypatch):
    from harborline.operators import components

    rounds = []
    settled = components._settled
    monkeypatch.setattr(components, "_settled", lambda neighbours: rounds.append(1) or settled(neighbours))
    order = np.random.default_rng(5).permutation(600).tolist()
    pairs = list(zip(order, order[1:]))
    got = components.component_labels(spark.createDataFrame(pairs, "src bigint, dst bigint")).collect()
    assert {r["node"]: r["component"] for r in got} == {n: 0 for n in range(1, 600)}
    assert len(rounds) <= 20


def test_component_labels_equal_brute_force(spark):
    from harborline.operators.components import component_labels

    rng = np.random.default_rng(3)
    pairs = [tuple(sorted(p)) for p in rng.integers(0, 150, (90, 2)).tolist()]
    pairs += [(200, n) for n in range(201, 260)] + [(7, 7)]
    expected = {n: c for n, c in _components(pairs).items() if n != c}
    rows = [*pairs, *[(b, a) for a, b in pairs[:20]], (None, 3), (300, None)]
    got = component_labels(spark.createDataFrame(rows, "src bigint, dst bigint")).collect()
    assert {r["node"]: r["component"] for r in got} == expected and len(got) == len(expected)


def test_no_links_give_no_components(spark):
    from harborline.operators.components import component_labels

    assert component_labels(spark.createDataFrame([], "src string, dst string")).count() == 0
