-- Cleaned header, cleaned consignee and cargo lines (key-less rows kept), full outer on the merged identifier.
WITH h AS (SELECT identifier, carrier_code, vessel_country_code, vessel_name, port_of_unlading,
       estimated_arrival_date, foreign_port_of_lading_qualifier, foreign_port_of_lading,
       manifest_quantity, manifest_unit,
       CASE WHEN weight_unit = 'Pounds' THEN weight / 2.2046e0 ELSE CAST(weight AS DOUBLE) END AS weight,
       CASE WHEN weight_unit = 'Pounds' THEN 'Kilograms' ELSE weight_unit END AS weight_unit,
       measurement, measurement_unit, record_status_indicator,
       CASE place_of_receipt WHEN 'SHANGHAI' THEN 'SHANGHAI,CHINA' WHEN 'CNTAO' THEN 'QINGDAO'
            ELSE place_of_receipt END AS place_of_receipt,
       port_of_destination, foreign_port_of_destination_qualifier, foreign_port_of_destination,
       conveyance_id_qualifier, conveyance_id, in_bond_entry_type, mode_of_transportation,
       secondary_notify_party_1, secondary_notify_party_2, secondary_notify_party_3,
       secondary_notify_party_4, secondary_notify_party_5, secondary_notify_party_6,
       secondary_notify_party_7, secondary_notify_party_8, secondary_notify_party_9,
       secondary_notify_party_10, actual_arrival_date,
       CAST(actual_arrival_date - estimated_arrival_date AS INTEGER) AS date_diff
     FROM ams_header),
c AS (SELECT x.identifier, x.consignee_name, x.consignee_address_1, x.consignee_address_2,
       x.consignee_address_3, x.consignee_address_4, x.city, x.state_province, x.zip_code,
       coalesce(x.country_code, o.country_code, 'US') AS country_code,
       x.contact_name, x.comm_number_qualifier, x.comm_number
     FROM ams_consignee x LEFT JOIN ams_country_override o ON x.consignee_name = o.consignee_name),
hc AS (SELECT coalesce(h.identifier, c.identifier) AS identifier, h.* EXCLUDE (identifier), c.* EXCLUDE (identifier)
       FROM h FULL OUTER JOIN c ON h.identifier = c.identifier)
SELECT coalesce(hc.identifier, d.identifier) AS identifier, hc.* EXCLUDE (identifier), d.* EXCLUDE (identifier)
FROM hc FULL OUTER JOIN ams_cargodesc d ON hc.identifier = d.identifier
