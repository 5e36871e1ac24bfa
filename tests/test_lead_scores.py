"""Lead scores rank held-out clients above other importers, and never see their labels."""

from __future__ import annotations

from pyspark.sql import functions as F

from harborline import catalog, schemas
from harborline.operators.bills import consignee_keys
from harborline.operators.leads import lead_scores
from harborline.sources.parquet import read_table


def test_held_out_clients_rank_higher(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    scores = catalog.lead_scores(spark, root)
    first = consignee_keys(read_table(spark, root, "ams_consignee")).groupBy("consignee_key").agg(F.min("identifier").alias("first"))
    rows = scores.join(first, "consignee_key").collect()
    assert len(rows) == first.count() == len({r.consignee_key for r in rows})
    assert all(0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r["first"] % 5 == 0]
    clients, others = ([r.score for r in held if r.is_client == kind] for kind in (True, False))
    assert len(clients) >= 100
    right = sum((c > o) + (c == o) / 2 for c in clients for o in others)
    assert right >= 0.65 * len(clients) * len(others)


def test_labels_of_held_out_importers_play_no_part(spark):
    header = spark.createDataFrame([], schemas.schema("ams_header"))
    columns = ["identifier", "consignee_name", "state_province"]
    rows = [(i, f"company {i}", "CA" if i % 2 else "TX") for i in range(1, 60)] + [(None, "nobody", "CA"), (70, " ", "CA")]
    consignee = spark.createDataFrame(rows, "identifier bigint, consignee_name string, state_province string")
    for c in schemas.schema("ams_consignee"):
        if c.name not in columns:
            consignee = consignee.withColumn(c.name, F.lit(None).cast(c.dataType))

    def scores(clients):
        accounts = spark.createDataFrame([(f"Company  {i}", "Client") for i in clients] + [("company 2", "Closed"), (None, "Client")],
                                         "company_name string, account_status string")
        return {r.consignee_key: (r.is_client, round(r.score, 9)) for r in lead_scores(header, consignee, accounts).collect()}

    learned = [i for i in range(1, 60, 2) if i % 5]
    one, other = scores(learned), scores([*learned, 10, 20])
    assert {k: v[1] for k, v in one.items()} == {k: v[1] for k, v in other.items()}
    assert other["COMPANY 10"][0] and not one["COMPANY 10"][0] and one["COMPANY 5"][1] > one["COMPANY 10"][1]
    assert len(one) == 59
    assert {v for _, v in scores([]).values()} == {0.0} and {v for _, v in scores(range(1, 60)).values()} == {1.0}
