-- Bills and house bills per trimmed master bill of lading.
WITH r AS (SELECT NULLIF(regexp_replace(master_bol_number, '^\s+|\s+$', '', 'g'), '') AS m, identifier,
                  NULLIF(regexp_replace(house_bol_number, '^\s+|\s+$', '', 'g'), '') AS h
           FROM ams_billgen WHERE identifier IS NOT NULL)
SELECT m AS master_bol_number, count(DISTINCT identifier) AS bills, count(DISTINCT h) AS house_bills
FROM r WHERE m IS NOT NULL GROUP BY 1
