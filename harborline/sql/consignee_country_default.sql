-- Missing consignee country filled as US.
SELECT identifier, consignee_name, coalesce(country_code, 'US') AS country_code FROM ams_consignee
