-- Per-table rows, keyless rows, header lines read as data and exact repeats.
SELECT 'ams_header' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE identifier IS NULL) AS null_identifier_rows,
       count(*) FILTER (WHERE coalesce(carrier_code = 'carrier_code' AND vessel_country_code = 'vessel_country_code' AND vessel_name = 'vessel_name' AND port_of_unlading = 'port_of_unlading' AND foreign_port_of_lading_qualifier = 'foreign_port_of_lading_qualifier' AND foreign_port_of_lading = 'foreign_port_of_lading' AND manifest_unit = 'manifest_unit' AND weight_unit = 'weight_unit' AND measurement_unit = 'measurement_unit' AND record_status_indicator = 'record_status_indicator' AND place_of_receipt = 'place_of_receipt' AND port_of_destination = 'port_of_destination' AND foreign_port_of_destination_qualifier = 'foreign_port_of_destination_qualifier' AND foreign_port_of_destination = 'foreign_port_of_destination' AND conveyance_id_qualifier = 'conveyance_id_qualifier' AND in_bond_entry_type = 'in_bond_entry_type' AND mode_of_transportation = 'mode_of_transportation' AND secondary_notify_party_1 = 'secondary_notify_party_1' AND secondary_notify_party_2 = 'secondary_notify_party_2' AND secondary_notify_party_3 = 'secondary_notify_party_3' AND secondary_notify_party_4 = 'secondary_notify_party_4' AND secondary_notify_party_5 = 'secondary_notify_party_5' AND secondary_notify_party_6 = 'secondary_notify_party_6' AND secondary_notify_party_7 = 'secondary_notify_party_7' AND secondary_notify_party_8 = 'secondary_notify_party_8' AND secondary_notify_party_9 = 'secondary_notify_party_9' AND secondary_notify_party_10 = 'secondary_notify_party_10', false)) AS header_line_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ams_header)) AS duplicate_rows
FROM ams_header
UNION ALL
SELECT 'ams_consignee' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE identifier IS NULL) AS null_identifier_rows,
       count(*) FILTER (WHERE coalesce(consignee_name = 'consignee_name' AND consignee_address_1 = 'consignee_address_1' AND consignee_address_2 = 'consignee_address_2' AND consignee_address_3 = 'consignee_address_3' AND consignee_address_4 = 'consignee_address_4' AND city = 'city' AND state_province = 'state_province' AND zip_code = 'zip_code' AND country_code = 'country_code' AND contact_name = 'contact_name' AND comm_number_qualifier = 'comm_number_qualifier' AND comm_number = 'comm_number', false)) AS header_line_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ams_consignee)) AS duplicate_rows
FROM ams_consignee
UNION ALL
SELECT 'ams_cargodesc' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE identifier IS NULL) AS null_identifier_rows,
       count(*) FILTER (WHERE coalesce(container_number = 'container_number' AND description_sequence_number = 'description_sequence_number' AND description_text = 'description_text', false)) AS header_line_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ams_cargodesc)) AS duplicate_rows
FROM ams_cargodesc
UNION ALL
SELECT 'ams_container' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE identifier IS NULL) AS null_identifier_rows,
       count(*) FILTER (WHERE coalesce(container_number = 'container_number' AND seal_number_1 = 'seal_number_1' AND seal_number_2 = 'seal_number_2' AND equipment_description_code = 'equipment_description_code' AND container_type = 'container_type' AND load_status = 'load_status' AND type_of_service = 'type_of_service', false)) AS header_line_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ams_container)) AS duplicate_rows
FROM ams_container
UNION ALL
SELECT 'ams_hazmat' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE identifier IS NULL) AS null_identifier_rows,
       count(*) FILTER (WHERE coalesce(container_number = 'container_number' AND hazmat_code = 'hazmat_code' AND hazmat_class = 'hazmat_class' AND hazmat_code_qualifier = 'hazmat_code_qualifier' AND hazmat_contact = 'hazmat_contact' AND hazmat_page_number = 'hazmat_page_number' AND hazmat_flash_point_temperature = 'hazmat_flash_point_temperature' AND hazmat_flash_point_temperature_negative_ind = 'hazmat_flash_point_temperature_negative_ind' AND hazmat_flash_point_temperature_unit = 'hazmat_flash_point_temperature_unit' AND hazmat_description = 'hazmat_description', false)) AS header_line_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ams_hazmat)) AS duplicate_rows
FROM ams_hazmat
UNION ALL
SELECT 'ams_hazmatclass' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE identifier IS NULL) AS null_identifier_rows,
       count(*) FILTER (WHERE coalesce(container_number = 'container_number' AND hazmat_classification = 'hazmat_classification', false)) AS header_line_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ams_hazmatclass)) AS duplicate_rows
FROM ams_hazmatclass
UNION ALL
SELECT 'ams_marksnumbers' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE identifier IS NULL) AS null_identifier_rows,
       count(*) FILTER (WHERE coalesce(container_number = 'container_number' AND marks_and_numbers_1 = 'marks_and_numbers_1' AND marks_and_numbers_2 = 'marks_and_numbers_2' AND marks_and_numbers_3 = 'marks_and_numbers_3' AND marks_and_numbers_4 = 'marks_and_numbers_4' AND marks_and_numbers_5 = 'marks_and_numbers_5' AND marks_and_numbers_6 = 'marks_and_numbers_6' AND marks_and_numbers_7 = 'marks_and_numbers_7' AND marks_and_numbers_8 = 'marks_and_numbers_8', false)) AS header_line_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ams_marksnumbers)) AS duplicate_rows
FROM ams_marksnumbers
UNION ALL
SELECT 'ams_notifyparty' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE identifier IS NULL) AS null_identifier_rows,
       count(*) FILTER (WHERE coalesce(notify_party_name = 'notify_party_name' AND notify_party_address_1 = 'notify_party_address_1' AND notify_party_address_2 = 'notify_party_address_2' AND notify_party_address_3 = 'notify_party_address_3' AND notify_party_address_4 = 'notify_party_address_4' AND city = 'city' AND state_province = 'state_province' AND zip_code = 'zip_code' AND country_code = 'country_code' AND contact_name = 'contact_name' AND comm_number_qualifier = 'comm_number_qualifier' AND comm_number = 'comm_number', false)) AS header_line_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ams_notifyparty)) AS duplicate_rows
FROM ams_notifyparty
UNION ALL
SELECT 'ams_shipper' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE identifier IS NULL) AS null_identifier_rows,
       count(*) FILTER (WHERE coalesce(notify_party_name = 'notify_party_name' AND notify_party_address_1 = 'notify_party_address_1' AND notify_party_address_2 = 'notify_party_address_2' AND notify_party_address_3 = 'notify_party_address_3' AND notify_party_address_4 = 'notify_party_address_4' AND city = 'city' AND state_province = 'state_province' AND zip_code = 'zip_code' AND country_code = 'country_code' AND contact_name = 'contact_name' AND comm_number_qualifier = 'comm_number_qualifier' AND comm_number = 'comm_number', false)) AS header_line_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ams_shipper)) AS duplicate_rows
FROM ams_shipper
UNION ALL
SELECT 'ams_tariff' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE identifier IS NULL) AS null_identifier_rows,
       count(*) FILTER (WHERE coalesce(container_number = 'container_number' AND description_sequence_number = 'description_sequence_number' AND harmonized_number = 'harmonized_number' AND harmonized_value = 'harmonized_value' AND harmonized_weight_unit = 'harmonized_weight_unit', false)) AS header_line_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ams_tariff)) AS duplicate_rows
FROM ams_tariff
UNION ALL
SELECT 'ams_billgen' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE identifier IS NULL) AS null_identifier_rows,
       count(*) FILTER (WHERE coalesce(master_bol_number = 'master_bol_number' AND house_bol_number = 'house_bol_number' AND sub_house_bol_number = 'sub_house_bol_number' AND voyage_number = 'voyage_number' AND bill_type_code = 'bill_type_code' AND manifest_number = 'manifest_number' AND trade_update_date = 'trade_update_date' AND run_date = 'run_date', false)) AS header_line_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ams_billgen)) AS duplicate_rows
FROM ams_billgen
