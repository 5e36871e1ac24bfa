"""Party graphs: company entity resolution and trade-network importance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harborline.functions.text import match_key, name_key, trimmed_or_null
from harborline.functions.units import kilograms
from harborline.operators.bills import KEY, bill_facts, bill_pairs
from harborline.operators.components import component_labels
from harborline.session import checkpoint_root


def _address_key(consignee: DataFrame) -> F.Column:
    addr = match_key("consignee_address_1", empty_as_null=False)
    zip_code = match_key("zip_code", empty_as_null=False)
    return F.when(F.col("consignee_address_1").isNotNull() & F.col("zip_code").isNotNull(),
                  F.concat(addr, F.lit("|"), zip_code))


def connected_components(edges: DataFrame, nodes: DataFrame, src: str, dst: str) -> DataFrame:
    """Label every node of ``nodes`` (column ``node``) with the smallest node of its component.

    ``edges`` link nodes (``src``) through hubs (``dst``): two nodes sharing a
    hub are connected. It is enough to link each node to the smallest node of
    each of its hubs, which keeps a hub with many nodes from pairing them all.
    """
    checkpoint_root(nodes.sparkSession)
    links = edges.select(F.col(src).alias("src"), F.col(dst).alias("hub")).dropna()
    smallest = links.groupBy("hub").agg(F.min("src").alias("dst")).checkpoint()
    labels = component_labels(links.join(smallest, "hub"))
    return (nodes.select("node").distinct().join(labels, "node", "left")
            .select("node", F.coalesce("component", "node").alias("label")))


def consignee_entity_resolution(consignee: DataFrame) -> DataFrame:
    """Group consignee name spellings into companies that share an address.

    Names are compared by :func:`harborline.functions.text.match_key`; two
    names are linked when rows carrying them share an address key (street line
    and zip code, both present, by the same match key). Companies are the
    connected components; ``entity_id`` is the component's smallest name key
    and ``entity_bills`` its distinct bills.
    """
    rows = (consignee.where(F.col(KEY).isNotNull())
            .select(KEY, match_key("consignee_name").alias("name_key"), _address_key(consignee).alias("_addr"))
            .where(F.col("name_key").isNotNull()))
    edges = rows.where(F.col("_addr").isNotNull()).select("name_key", "_addr")
    nodes = rows.select(F.col("name_key").alias("node"))
    labels = connected_components(edges, nodes, "name_key", "_addr")
    labelled = labels.select(F.col("node").alias("name_key"), F.col("label").alias("entity_id"))
    bills = (rows.select("name_key", KEY).distinct().join(labelled, "name_key")
             .select("entity_id", KEY).distinct()
             .groupBy("entity_id").agg(F.count(F.lit(1)).alias("entity_bills")))
    return labelled.join(bills, "entity_id").select("name_key", "entity_id", "entity_bills")


#: Damping factor of the network rank.
DAMPING = 0.85


def party_network_rank(shipper: DataFrame, consignee: DataFrame, damping: float = DAMPING) -> DataFrame:
    """PageRank of shippers and importers in the shipper-to-consignee network.

    Nodes are (role, name key); an edge runs from a shipper to a consignee,
    weighted by the distinct bills they share. Dangling nodes spread their
    rank evenly over all N nodes.

    Because every edge runs from a shipper to a consignee, no node both sends
    and receives, and the fixed point has a closed form. A shipper receives
    nothing, so all shippers share one rank x = (1 - d)/N + d*D/N, D being the
    dangling rank. A consignee c gets r(c) = x * (1 + d * f(c)) with
    f(c) = sum over shippers s of w(s, c) / out(s). Ranks sum to one and each
    shipper with edges passes on exactly its rank, so N*x + d*x*S = 1, where S
    counts shippers with edges: x = 1 / (N + d*S). The ranks thus come from one
    pass of joins and aggregates instead of an iteration.
    """
    s_rows = shipper.select(KEY, name_key("notify_party_name").alias("party_key"))
    c_rows = consignee.select(KEY, name_key("consignee_name").alias("party_key"))
    nodes = (s_rows.select(F.lit("shipper").alias("role"), "party_key")
             .unionByName(c_rows.select(F.lit("consignee").alias("role"), "party_key"))
             .where(F.col("party_key").isNotNull()).distinct())
    weights = (bill_pairs(shipper, consignee)
               .groupBy("shipper_key", "consignee_key").agg(F.count(F.lit(1)).alias("w")))
    out = weights.groupBy("shipper_key").agg(F.sum("w").alias("out"))
    inflow = (weights.join(out, "shipper_key")
              .groupBy("consignee_key").agg(F.sum(F.col("w") / F.col("out")).alias("f")))
    sizes = dict(nodes.select(F.lit("n").alias("k")).unionByName(out.select(F.lit("s").alias("k")))
                 .groupBy("k").count().collect())
    n, s = sizes.get("n", 0), sizes.get("s", 0)
    x = 1.0 / (n + damping * s) if n else 0.0
    flows = inflow.select(F.lit("consignee").alias("role"), F.col("consignee_key").alias("party_key"), "f")
    ranked = nodes.join(flows, ["role", "party_key"], "left")
    return ranked.select("role", "party_key",
                         (F.lit(x) * (F.lit(1.0) + F.lit(damping) * F.coalesce("f", F.lit(0.0)))).alias("rank"))


def entity_weight(consignee: DataFrame, header: DataFrame, entities: DataFrame) -> DataFrame:
    """Bills and shipped weight per resolved company (``entity_id`` of :func:`consignee_entity_resolution`).

    A bill counts once per company however many of its spellings name it; its
    weight is the sum of its header weights in kilograms.
    """
    rows = (consignee.where(F.col(KEY).isNotNull())
            .select(KEY, match_key("consignee_name").alias("name_key")).where(F.col("name_key").isNotNull())
            .distinct())
    names = entities.groupBy("entity_id").agg(F.count(F.lit(1)).alias("spellings"))
    bills = rows.join(entities.select("name_key", "entity_id"), "name_key").select("entity_id", KEY).distinct()
    per_entity = (bills.join(bill_facts(header), KEY, "left").groupBy("entity_id")
                  .agg(F.count(F.lit(1)).alias("bills"), F.sum("weight").alias("total_weight")))
    return names.join(per_entity, "entity_id").select("entity_id", "spellings", "bills", "total_weight")


def new_business_leads(header: DataFrame, consignee: DataFrame, accounts: DataFrame) -> DataFrame:
    """Importing companies that are not clients under any of their names or addresses.

    Importers and the accounts of the customer book are linked into companies by
    shared addresses (street and zip code, both usable). A company with an account
    whose status is 'Client' is left out. The others come with their distinct names,
    bills and phone numbers, the weight of those bills and their latest arrival.
    """
    def address(street: str) -> F.Column:
        return F.concat(match_key(street), F.lit("|"), match_key("zip_code")).alias("address")

    importers = (consignee.where(F.col(KEY).isNotNull())
                 .select(KEY, match_key("consignee_name").alias("name"), address("consignee_address_1"),
                         F.when(F.col("comm_number_qualifier") == "TE", trimmed_or_null("comm_number")).alias("phone"))
                 .where(F.col("name").isNotNull()))
    booked = (accounts.select(match_key("company_name").alias("name"), address("street_address"), "account_status")
              .where(F.col("name").isNotNull()))
    places = importers.select("name", "address").unionByName(booked.select("name", "address"))
    companies = (connected_components(places, places.withColumnRenamed("name", "node"), "name", "address")
                 .select(F.col("node").alias("name"), F.col("label").alias("company")).checkpoint())
    clients = booked.where(F.col("account_status") == "Client").join(companies, "name").select("company").distinct()
    leads = importers.join(companies.join(clients, "company", "left_anti"), "name")
    contacts = leads.groupBy("company").agg(
        F.min("name").alias("company_id"), F.count_distinct("name").alias("names"),
        F.sort_array(F.collect_set("phone")).alias("phones"))
    shipped = header.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(
        F.sum(kilograms("weight", "weight_unit")).alias("weight"), F.max("actual_arrival_date").alias("arrival"))
    totals = (leads.select("company", KEY).distinct().join(shipped, KEY, "left").groupBy("company")
              .agg(F.count(F.lit(1)).alias("bills"), F.sum("weight").alias("total_weight"),
                   F.max("arrival").alias("last_arrival")))
    return contacts.join(totals, "company").select("company_id", "names", "bills", "total_weight", "last_arrival", "phones")
