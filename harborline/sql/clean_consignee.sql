-- The published consignee: missing country by exact company name, else US; keyed rows only.
SELECT c.identifier, c.consignee_name, c.consignee_address_1, c.consignee_address_2,
       c.consignee_address_3, c.consignee_address_4, c.city, c.state_province, c.zip_code,
       coalesce(c.country_code, o.country_code, 'US') AS country_code,
       c.contact_name, c.comm_number_qualifier, c.comm_number
FROM ams_consignee c LEFT JOIN ams_country_override o ON c.consignee_name = o.consignee_name
WHERE c.identifier IS NOT NULL
