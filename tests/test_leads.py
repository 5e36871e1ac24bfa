"""Companies to call, compared with a plain search over the same rows."""

from __future__ import annotations

import pytest
import regex

from harborline import catalog


def _key(text):
    return regex.sub(r"[^\p{L}\p{Nd}]", "", (text or "").upper())


def _expected(spark, root):
    header, consignee, accounts = (spark.read.parquet(f"{root}/{t}.parquet").collect()
                                   for t in ("ams_header", "ams_consignee", "ams_client_account"))
    importers = [r for r in consignee if r.identifier is not None and _key(r.consignee_name)]
    places = [(_key(r.consignee_name), _key(r.consignee_address_1), _key(r.zip_code)) for r in importers]
    places += [(_key(r.company_name), _key(r.street_address), _key(r.zip_code)) for r in accounts if _key(r.company_name)]
    company, changed = {name: name for name, _, _ in places}, True
    while changed:
        least, changed = {}, False
        for name, *address in places:
            for at in [("name", name), *([("address", *address)] if all(address) else [])]:
                least[at] = min(least.get(at, company[name]), company[name])
        for name, *address in places:
            if all(address) and least["address", *address] < company[name]:
                company[name], changed = least["address", *address], True
    clients = {company[_key(r.company_name)] for r in accounts if r.account_status == "Client" and _key(r.company_name)}
    versions, leads = {}, {}
    for r in header:
        versions.setdefault(r.identifier, []).append(r)
    for r in importers:
        if (at := company[_key(r.consignee_name)]) not in clients:
            leads.setdefault(at, []).append(r)
    for rows in leads.values():
        names, bills = {_key(r.consignee_name) for r in rows}, {r.identifier for r in rows}
        shipped = [h for b in bills for h in versions.get(b, [])]
        weights = [h.weight / (2.2046 if h.weight_unit == "Pounds" else 1) for h in shipped if h.weight is not None]
        phones = {r.comm_number.strip() for r in rows if r.comm_number_qualifier == "TE" and r.comm_number} - {""}
        yield (min(names), len(names), len(bills), pytest.approx(sum(weights)) if weights else None,
               max((h.actual_arrival_date for h in shipped if h.actual_arrival_date), default=None), sorted(phones))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_leads_are_companies_without_a_client_account(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    expected = sorted(_expected(spark, root), key=lambda r: r[0])
    assert expected
    assert sorted((tuple(r) for r in catalog.new_business_leads(spark, root).collect()), key=lambda r: r[0]) == expected
