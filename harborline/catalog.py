"""Ready-made jobs over a folder of manifest tables.

Each function takes a session and ``root``, a folder holding the tables as
``root/<table>.parquet`` (``ams_header.parquet`` and so on), and returns a
DataFrame. Jobs that need statistics, several rounds or a model run Spark jobs while
they build it; the others run nothing until the caller acts. The functions only wire
tables to the operators in :mod:`harborline.operators`, which hold the logic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from harborline import schemas
from harborline.functions.dates import arrival_month as arrival_month_col
from harborline.functions.recode import recode
from harborline.operators import (cleaning, graphs, joins, leads, learning, matching, parties, quality, shipments, sketches,
                                  summaries, text_search, trends)
from harborline.plans import publish
from harborline.session import work_path
from harborline.sources.parquet import read_table, read_tables


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# --- cleaning -----------------------------------------------------------------------------

def clean_header(spark: SparkSession, root: str) -> DataFrame:
    """The published header table."""
    return cleaning.clean_header(_t(spark, root, "ams_header"))


def clean_consignee(spark: SparkSession, root: str) -> DataFrame:
    """The published consignee table, countries filled from the override lookup."""
    return cleaning.clean_consignee(_t(spark, root, "ams_consignee"),
                                    _t(spark, root, schemas.COUNTRY_OVERRIDE_TABLE))


def clean_tariff(spark: SparkSession, root: str) -> DataFrame:
    """The published tariff table."""
    return cleaning.clean_tariff(_t(spark, root, "ams_tariff"))


def clean_billgen(spark: SparkSession, root: str) -> DataFrame:
    """The published bills-of-lading table."""
    return cleaning.clean_billgen(_t(spark, root, "ams_billgen"))


def header_weight_kg(spark: SparkSession, root: str) -> DataFrame:
    """Header weights converted to kilograms, every row."""
    return cleaning.header_weight_kg(_t(spark, root, "ams_header")).select("identifier", "weight", "weight_unit")


def tariff_weight_kg(spark: SparkSession, root: str) -> DataFrame:
    """Tariff-line weights converted to kilograms, every row."""
    return (cleaning.tariff_weight_kg(_t(spark, root, "ams_tariff"))
            .select("identifier", "description_sequence_number", "harmonized_weight", "harmonized_weight_unit"))


def header_parse_dates(spark: SparkSession, root: str) -> DataFrame:
    """Both header arrival columns as dates, every row."""
    return (cleaning.parse_dates(_t(spark, root, "ams_header"), ["estimated_arrival_date", "actual_arrival_date"])
            .select("identifier", "estimated_arrival_date", "actual_arrival_date"))


def billgen_parse_dates(spark: SparkSession, root: str) -> DataFrame:
    """Both bill-of-lading text dates parsed strictly, every row."""
    return (cleaning.clean_billgen(_t(spark, root, "ams_billgen"), keep_unkeyed=True)
            .select("identifier", "trade_update_date", "run_date"))


def place_of_receipt_alias(spark: SparkSession, root: str) -> DataFrame:
    """Place of receipt with its known aliases resolved, every header row."""
    return cleaning.canonicalize_places(_t(spark, root, "ams_header")).select("identifier", "place_of_receipt")


def arrival_delay_days(spark: SparkSession, root: str) -> DataFrame:
    """Days late (positive) or early of each header row."""
    return (cleaning.with_arrival_delay(_t(spark, root, "ams_header"))
            .select("identifier", "estimated_arrival_date", "actual_arrival_date", "date_diff"))


def consignee_country_default(spark: SparkSession, root: str) -> DataFrame:
    """Consignee country with a missing value filled as US, no name lookup."""
    return cleaning.fill_country(_t(spark, root, "ams_consignee")).select("identifier", "consignee_name", "country_code")


def consignee_country_override(spark: SparkSession, root: str) -> DataFrame:
    """Consignee country filled by exact company name from the lookup, else US."""
    return (cleaning.fill_country(_t(spark, root, "ams_consignee"), _t(spark, root, schemas.COUNTRY_OVERRIDE_TABLE))
            .select("identifier", "consignee_name", "country_code"))


#: Load status codes of containers and their meaning.
LOAD_STATES = {"L": "LOADED", "E": "EMPTY"}


def recode_with_default(spark: SparkSession, root: str) -> DataFrame:
    """Container load status spelled out; unknown codes and NULL become UNKNOWN."""
    return (_t(spark, root, "ams_container")
            .select("identifier", "container_number", "load_status",
                    recode("load_status", LOAD_STATES, "UNKNOWN").alias("load_state")))


def drop_null_identifier(spark: SparkSession, root: str) -> DataFrame:
    """Container rows that carry a shipment key."""
    return cleaning.drop_unkeyed(_t(spark, root, "ams_container"))


def arrival_month(spark: SparkSession, root: str) -> DataFrame:
    """Each header row labelled with its actual arrival month."""
    return (_t(spark, root, "ams_header")
            .select("identifier", "actual_arrival_date",
                    arrival_month_col("actual_arrival_date").alias("arrival_date_year_month")))


# --- joins and weight summaries ---------------------------------------------------------------

def _joined_inputs(spark: SparkSession, root: str):
    header = cleaning.clean_header(_t(spark, root, "ams_header"), keep_unkeyed=True)
    consignee = cleaning.clean_consignee(_t(spark, root, "ams_consignee"),
                                         _t(spark, root, schemas.COUNTRY_OVERRIDE_TABLE), keep_unkeyed=True)
    return header, consignee


def join_header_consignee(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned shipments and consignees, full outer on the shipment key."""
    return joins.join_header_consignee(*_joined_inputs(spark, root))


def join_cargo_description(spark: SparkSession, root: str) -> DataFrame:
    """Shipments, consignees and cargo lines, full outer on the shipment key."""
    header, consignee = _joined_inputs(spark, root)
    return joins.join_cargo_description(header, consignee, _t(spark, root, "ams_cargodesc"))


def join_shipper(spark: SparkSession, root: str) -> DataFrame:
    """The four-table join: shipments, consignees, cargo lines and shippers."""
    header, consignee = _joined_inputs(spark, root)
    return joins.join_shipper(header, consignee, _t(spark, root, "ams_cargodesc"), _t(spark, root, "ams_shipper"))


def weight_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Shipped weight statistics per arrival month."""
    return summaries.weight_by_month(_t(spark, root, "ams_header"))


def weight_by_port_month(spark: SparkSession, root: str) -> DataFrame:
    """Shipped weight statistics per foreign lading port and arrival month."""
    return summaries.weight_by_port_month(_t(spark, root, "ams_header"))


def weight_by_consignee(spark: SparkSession, root: str) -> DataFrame:
    """Weight statistics per consignee, lading port, shipper, description and month."""
    return summaries.weight_by_consignee(_t(spark, root, "ams_header"), _t(spark, root, "ams_consignee"),
                                         _t(spark, root, "ams_cargodesc"), _t(spark, root, "ams_shipper"))


def summary_preview(spark: SparkSession, root: str) -> DataFrame:
    """First twenty rows of the consignee weight summary in key order."""
    return summaries.summary_preview(weight_by_consignee(spark, root))


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per manifest table before any cleaning."""
    return summaries.row_counts({t: _t(spark, root, t) for t in schemas.FEED_TABLES})


def total_rows_processed(spark: SparkSession, root: str) -> DataFrame:
    """Total rows over all manifest tables."""
    return summaries.total_rows({t: _t(spark, root, t) for t in schemas.FEED_TABLES})


# --- importer and shipper reports ---------------------------------------------------------------

def consignee_profile(spark: SparkSession, root: str) -> DataFrame:
    """Lead list: one row per importer with bills, weight, active months and lading ports."""
    return parties.consignee_profile(_t(spark, root, "ams_header"), _t(spark, root, "ams_consignee"))


def top_consignees_by_weight(spark: SparkSession, root: str) -> DataFrame:
    """The hundred heaviest importers of each arrival year."""
    return parties.top_consignees_by_weight(_t(spark, root, "ams_header"), _t(spark, root, "ams_consignee"))


def shipper_consignee_lanes(spark: SparkSession, root: str) -> DataFrame:
    """Bills and weight per foreign shipper and importer pair."""
    return parties.shipper_consignee_lanes(_t(spark, root, "ams_header"), _t(spark, root, "ams_consignee"),
                                           _t(spark, root, "ams_shipper"))


def new_consignees_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Importers shipping for the first time, and importers active, per month."""
    return parties.new_consignees_by_month(_t(spark, root, "ams_header"), _t(spark, root, "ams_consignee"))


def consignee_weight_trend(spark: SparkSession, root: str) -> DataFrame:
    """Month-over-month change of each importer's shipped weight."""
    return parties.consignee_weight_trend(_t(spark, root, "ams_header"), _t(spark, root, "ams_consignee"))


def country_weight_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of each year's shipped weight by consignee country."""
    return parties.country_weight_share(_t(spark, root, "ams_header"), _t(spark, root, "ams_consignee"),
                                        _t(spark, root, schemas.COUNTRY_OVERRIDE_TABLE))


def notify_party_directory(spark: SparkSession, root: str) -> DataFrame:
    """Contact directory of notify parties."""
    return parties.notify_party_directory(_t(spark, root, "ams_notifyparty"))


# --- shipments, containers, carriers and goods ---------------------------------------------------

def shipment_rollup(spark: SparkSession, root: str) -> DataFrame:
    """One row per bill with counts from each child table."""
    return shipments.shipment_rollup(*[_t(spark, root, t) for t in
                                       ("ams_header", "ams_cargodesc", "ams_container", "ams_hazmat", "ams_tariff")])


def container_mix_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Containers per arrival month, length and load status."""
    return shipments.container_mix_by_month(_t(spark, root, "ams_container"), _t(spark, root, "ams_header"))


def carrier_monthly_volume(spark: SparkSession, root: str) -> DataFrame:
    """Bills, containers and weight per carrier and arrival month."""
    return shipments.carrier_monthly_volume(_t(spark, root, "ams_header"), _t(spark, root, "ams_container"))


def vessel_port_calls(spark: SparkSession, root: str) -> DataFrame:
    """Bills and containers per vessel, unlading port and arrival day."""
    return shipments.vessel_port_calls(_t(spark, root, "ams_header"), _t(spark, root, "ams_container"))


def trade_lane_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Bills and weight per lading port, unlading port and arrival month."""
    return shipments.trade_lane_monthly(_t(spark, root, "ams_header"))


def arrival_delay_by_port(spark: SparkSession, root: str) -> DataFrame:
    """Punctuality per unlading port and arrival month."""
    return shipments.arrival_delay_by_port(_t(spark, root, "ams_header"))


def hazmat_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Dangerous goods per hazard class."""
    return shipments.hazmat_by_class(_t(spark, root, "ams_hazmat"))


def hs_chapter_weight(spark: SparkSession, root: str) -> DataFrame:
    """Tariff lines, bills and kilograms per HS chapter."""
    return shipments.hs_chapter_weight(_t(spark, root, "ams_tariff"))


def house_bills_per_master(spark: SparkSession, root: str) -> DataFrame:
    """Bills and house bills per master bill of lading."""
    return shipments.house_bills_per_master(_t(spark, root, "ams_billgen"))


# --- feed quality ----------------------------------------------------------------------------------

def feed_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-table rows, missing keys, header lines read as data and exact repeats."""
    return quality.feed_quality_report({t: _t(spark, root, t) for t in schemas.FEED_TABLES})


def orphan_child_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows and bills of each child table without a header."""
    return quality.orphan_child_rows(_t(spark, root, "ams_header"),
                                     {t: _t(spark, root, t) for t in schemas.CHILD_TABLES})


def header_version_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Bills filed in more than one differing header version."""
    return quality.header_version_conflicts(_t(spark, root, "ams_header"))


# --- text search -------------------------------------------------------------------------------------

def description_term_counts(spark: SparkSession, root: str) -> DataFrame:
    """Vocabulary of cargo descriptions."""
    return text_search.description_term_counts(_t(spark, root, "ams_cargodesc"))


def cargo_keyword_search(spark: SparkSession, root: str) -> DataFrame:
    """Bills whose cargo mentions the default search terms."""
    return text_search.cargo_keyword_search(_t(spark, root, "ams_cargodesc"))


def secondary_notify_unpivot(spark: SparkSession, root: str) -> DataFrame:
    """One row per secondary notify party of a bill."""
    return text_search.secondary_notify_unpivot(_t(spark, root, "ams_header"))


def marks_unpivot(spark: SparkSession, root: str) -> DataFrame:
    """One row per container marking."""
    return text_search.marks_unpivot(_t(spark, root, "ams_marksnumbers"))


# --- rankings, rolling windows, roll-ups ---------------------------------------------------------------

def port_rank_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Lading ports ranked by weight within each arrival month."""
    return trends.port_rank_by_month(_t(spark, root, "ams_header"))


def rolling_port_weight(spark: SparkSession, root: str) -> DataFrame:
    """Three-month rolling weight per lading port."""
    return trends.rolling_port_weight(_t(spark, root, "ams_header"))


def weight_rollup_port_month(spark: SparkSession, root: str) -> DataFrame:
    """Port-month weight with port subtotals and a grand total."""
    return trends.weight_rollup_port_month(_t(spark, root, "ams_header"))


# --- sketches ------------------------------------------------------------------------------------------

def approx_distinct_consignees(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct importers per lading port and arrival month."""
    return sketches.approx_distinct_consignees(_t(spark, root, "ams_header"), _t(spark, root, "ams_consignee"))


def approx_weight_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate weight percentiles per lading port."""
    return sketches.approx_weight_quantiles(_t(spark, root, "ams_header"))


def approx_top_descriptions(spark: SparkSession, root: str) -> DataFrame:
    """Cargo descriptions making up at least one percent of cargo lines."""
    return sketches.approx_top_descriptions(_t(spark, root, "ams_cargodesc"))


# --- end-to-end batch job ------------------------------------------------------------------------------

def publish_lake(spark: SparkSession, root: str, out_root: str | None = None, run: str = "All") -> DataFrame:
    """Clean and summarize the tables in ``root`` and publish fourteen datasets under ``out_root``.

    Without ``out_root`` the lake goes to a fresh folder under the session's
    shared checkpoint folder. Returns rows written per dataset.
    """
    target = out_root or work_path(spark, "lake")
    return publish.publish_lake(spark, read_tables(spark, root), _t(spark, root, schemas.COUNTRY_OVERRIDE_TABLE),
                                target, run)


# --- party graphs and learned models -------------------------------------------------------------------

def consignee_entity_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Consignee name spellings grouped into companies by shared addresses."""
    return graphs.consignee_entity_resolution(_t(spark, root, "ams_consignee"))


def party_network_rank(spark: SparkSession, root: str) -> DataFrame:
    """Importance of shippers and importers in the trade network."""
    return graphs.party_network_rank(_t(spark, root, "ams_shipper"), _t(spark, root, "ams_consignee"))


def hs_chapter_from_description(spark: SparkSession, root: str) -> DataFrame:
    """HS chapter predicted for every cargo line from its description."""
    return learning.hs_chapter_from_description(_t(spark, root, "ams_cargodesc"), _t(spark, root, "ams_tariff"))


def arrival_delay_model(spark: SparkSession, root: str) -> DataFrame:
    """Predicted arrival delay of every bill arrival."""
    return learning.arrival_delay_model(_t(spark, root, "ams_header"))


# --- further lead-generation reports --------------------------------------------------------------------

def carrier_punctuality(spark: SparkSession, root: str) -> DataFrame:
    """Carriers ranked per arrival year by share of late arrivals, then mean delay."""
    return shipments.carrier_punctuality(_t(spark, root, "ams_header"))


def hazmat_lanes(spark: SparkSession, root: str) -> DataFrame:
    """Dangerous-goods items and bills per hazard class and port pair."""
    return shipments.hazmat_lanes(_t(spark, root, "ams_hazmat"), _t(spark, root, "ams_header"))


def consignee_entity_weight(spark: SparkSession, root: str) -> DataFrame:
    """Bills and shipped weight per resolved consignee company."""
    consignee = _t(spark, root, "ams_consignee")
    return graphs.entity_weight(consignee, _t(spark, root, "ams_header"),
                                graphs.consignee_entity_resolution(consignee))


def importer_commodity_mix(spark: SparkSession, root: str) -> DataFrame:
    """Bills, tariff lines and kilograms per importer and HS chapter."""
    return parties.importer_commodity_mix(_t(spark, root, "ams_consignee"), _t(spark, root, "ams_tariff"))


def lading_port_seasonality(spark: SparkSession, root: str) -> DataFrame:
    """Each lading port's monthly weight as a share of its yearly weight."""
    return trends.lading_port_seasonality(_t(spark, root, "ams_header"))


def importer_growth_leads(spark: SparkSession, root: str) -> DataFrame:
    """Importers ranked by the growth of their shipped weight over the last six months."""
    return parties.importer_growth_leads(_t(spark, root, "ams_header"), _t(spark, root, "ams_consignee"))


def new_business_leads(spark: SparkSession, root: str) -> DataFrame:
    """Importing companies that are not clients yet, with what they ship and their phone numbers."""
    return graphs.new_business_leads(_t(spark, root, "ams_header"), _t(spark, root, "ams_consignee"),
                                     _t(spark, root, "ams_client_account"))


def lead_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every importer with a score for how much it resembles the sales team's clients."""
    return leads.lead_scores(_t(spark, root, "ams_header"), _t(spark, root, "ams_consignee"),
                             _t(spark, root, "ams_client_account"))


def current_shipments(spark: SparkSession, root: str) -> DataFrame:
    """One header per bill as it finally stands after amendments and deletions."""
    return shipments.current_shipments(_t(spark, root, "ams_header"))


def container_contents(spark: SparkSession, root: str) -> DataFrame:
    """What each container holds, in one record."""
    return shipments.container_contents(*[_t(spark, root, f"ams_{t}") for t in
                                          ("container", "cargodesc", "tariff", "hazmat", "marksnumbers")])


def client_name_matches(spark: SparkSession, root: str) -> DataFrame:
    """Importers whose names are at most two characters from one in the customer book."""
    return matching.client_name_matches(_t(spark, root, "ams_consignee"), _t(spark, root, "ams_client_account"))
