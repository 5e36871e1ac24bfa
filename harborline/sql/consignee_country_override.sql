-- Missing consignee country filled by exact company name, else US.
SELECT c.identifier, c.consignee_name,
       coalesce(c.country_code, o.country_code, 'US') AS country_code
FROM ams_consignee c LEFT JOIN ams_country_override o ON c.consignee_name = o.consignee_name
