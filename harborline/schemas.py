"""Declared schemas of the eleven manifest feed tables.

The customs feed arrives as headerless CSV whose fields bind to columns by
position, so each table has a fixed, ordered schema. Every column is nullable:
nothing in the feed is enforced. ``identifier`` (the shipment key, filing date
followed by a serial number) is a 64-bit integer because its values exceed the
32-bit range.
"""

from __future__ import annotations

from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType

_TYPES = {"BIGINT": LongType(), "INT": IntegerType(), "STRING": StringType(), "DATE": DateType()}

# Column names and types of each feed table, in file order.
_DDL = {
    "ams_header": """
        identifier BIGINT, carrier_code STRING, vessel_country_code STRING, vessel_name STRING,
        port_of_unlading STRING, estimated_arrival_date DATE,
        foreign_port_of_lading_qualifier STRING, foreign_port_of_lading STRING,
        manifest_quantity INT, manifest_unit STRING, weight INT, weight_unit STRING,
        measurement INT, measurement_unit STRING, record_status_indicator STRING,
        place_of_receipt STRING, port_of_destination STRING,
        foreign_port_of_destination_qualifier STRING, foreign_port_of_destination STRING,
        conveyance_id_qualifier STRING, conveyance_id INT, in_bond_entry_type STRING,
        mode_of_transportation STRING,
        secondary_notify_party_1 STRING, secondary_notify_party_2 STRING,
        secondary_notify_party_3 STRING, secondary_notify_party_4 STRING,
        secondary_notify_party_5 STRING, secondary_notify_party_6 STRING,
        secondary_notify_party_7 STRING, secondary_notify_party_8 STRING,
        secondary_notify_party_9 STRING, secondary_notify_party_10 STRING,
        actual_arrival_date DATE
    """,
    "ams_consignee": """
        identifier BIGINT, consignee_name STRING,
        consignee_address_1 STRING, consignee_address_2 STRING,
        consignee_address_3 STRING, consignee_address_4 STRING,
        city STRING, state_province STRING, zip_code STRING, country_code STRING,
        contact_name STRING, comm_number_qualifier STRING, comm_number STRING
    """,
    "ams_cargodesc": """
        identifier BIGINT, container_number STRING, description_sequence_number STRING,
        piece_count INT, description_text STRING
    """,
    "ams_container": """
        identifier BIGINT, container_number STRING, seal_number_1 STRING, seal_number_2 STRING,
        equipment_description_code STRING, container_length INT, container_height INT,
        container_width INT, container_type STRING, load_status STRING, type_of_service STRING
    """,
    "ams_hazmat": """
        identifier BIGINT, container_number STRING, hazmat_sequence_number INT,
        hazmat_code STRING, hazmat_class STRING, hazmat_code_qualifier STRING,
        hazmat_contact STRING, hazmat_page_number STRING,
        hazmat_flash_point_temperature STRING,
        hazmat_flash_point_temperature_negative_ind STRING,
        hazmat_flash_point_temperature_unit STRING, hazmat_description STRING
    """,
    "ams_hazmatclass": """
        identifier BIGINT, container_number STRING, hazmat_sequence_number INT,
        hazmat_classification STRING
    """,
    "ams_marksnumbers": """
        identifier BIGINT, container_number STRING,
        marks_and_numbers_1 STRING, marks_and_numbers_2 STRING,
        marks_and_numbers_3 STRING, marks_and_numbers_4 STRING,
        marks_and_numbers_5 STRING, marks_and_numbers_6 STRING,
        marks_and_numbers_7 STRING, marks_and_numbers_8 STRING
    """,
    # The shipper feed reuses the notify-party column names; here they describe the shipper.
    "ams_notifyparty": """
        identifier BIGINT, notify_party_name STRING,
        notify_party_address_1 STRING, notify_party_address_2 STRING,
        notify_party_address_3 STRING, notify_party_address_4 STRING,
        city STRING, state_province STRING, zip_code STRING, country_code STRING,
        contact_name STRING, comm_number_qualifier STRING, comm_number STRING
    """,
    "ams_shipper": """
        identifier BIGINT, notify_party_name STRING,
        notify_party_address_1 STRING, notify_party_address_2 STRING,
        notify_party_address_3 STRING, notify_party_address_4 STRING,
        city STRING, state_province STRING, zip_code STRING, country_code STRING,
        contact_name STRING, comm_number_qualifier STRING, comm_number STRING
    """,
    "ams_tariff": """
        identifier BIGINT, container_number STRING, description_sequence_number STRING,
        harmonized_number STRING, harmonized_value STRING, harmonized_weight INT,
        harmonized_weight_unit STRING
    """,
    "ams_billgen": """
        identifier BIGINT, master_bol_number STRING, house_bol_number STRING,
        sub_house_bol_number STRING, voyage_number STRING, bill_type_code STRING,
        manifest_number STRING, trade_update_date STRING, run_date STRING
    """,
}

#: The eleven manifest tables, in the order the feed lists them.
FEED_TABLES: tuple[str, ...] = tuple(_DDL)

#: Child tables: every manifest table except the header.
CHILD_TABLES: tuple[str, ...] = tuple(t for t in FEED_TABLES if t != "ams_header")

#: Company-to-country lookup used to fill missing consignee countries.
COUNTRY_OVERRIDE_TABLE = "ams_country_override"


def schema(table: str) -> StructType:
    """Return the declared, all-nullable schema of a feed table."""
    fields = (item.split() for item in _DDL[table].split(","))
    return StructType([StructField(name, _TYPES[kind], True) for name, kind in fields])


def columns(table: str) -> list[str]:
    """Column names of a feed table in file order."""
    return schema(table).fieldNames()


def short_name(table: str) -> str:
    """Dataset name of a feed table in the lake: ``ams_header`` is published as ``header``."""
    return table[4:] if table.startswith("ams_") else table
