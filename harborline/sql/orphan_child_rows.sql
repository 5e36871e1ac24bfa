-- Rows and bills of each child table whose identifier has no header row.
SELECT 'ams_consignee' AS table_name, count(*) AS orphan_rows, count(DISTINCT identifier) AS orphan_bills
FROM ams_consignee WHERE identifier IS NOT NULL
  AND identifier NOT IN (SELECT identifier FROM ams_header WHERE identifier IS NOT NULL)
UNION ALL
SELECT 'ams_cargodesc' AS table_name, count(*) AS orphan_rows, count(DISTINCT identifier) AS orphan_bills
FROM ams_cargodesc WHERE identifier IS NOT NULL
  AND identifier NOT IN (SELECT identifier FROM ams_header WHERE identifier IS NOT NULL)
UNION ALL
SELECT 'ams_container' AS table_name, count(*) AS orphan_rows, count(DISTINCT identifier) AS orphan_bills
FROM ams_container WHERE identifier IS NOT NULL
  AND identifier NOT IN (SELECT identifier FROM ams_header WHERE identifier IS NOT NULL)
UNION ALL
SELECT 'ams_hazmat' AS table_name, count(*) AS orphan_rows, count(DISTINCT identifier) AS orphan_bills
FROM ams_hazmat WHERE identifier IS NOT NULL
  AND identifier NOT IN (SELECT identifier FROM ams_header WHERE identifier IS NOT NULL)
UNION ALL
SELECT 'ams_hazmatclass' AS table_name, count(*) AS orphan_rows, count(DISTINCT identifier) AS orphan_bills
FROM ams_hazmatclass WHERE identifier IS NOT NULL
  AND identifier NOT IN (SELECT identifier FROM ams_header WHERE identifier IS NOT NULL)
UNION ALL
SELECT 'ams_marksnumbers' AS table_name, count(*) AS orphan_rows, count(DISTINCT identifier) AS orphan_bills
FROM ams_marksnumbers WHERE identifier IS NOT NULL
  AND identifier NOT IN (SELECT identifier FROM ams_header WHERE identifier IS NOT NULL)
UNION ALL
SELECT 'ams_notifyparty' AS table_name, count(*) AS orphan_rows, count(DISTINCT identifier) AS orphan_bills
FROM ams_notifyparty WHERE identifier IS NOT NULL
  AND identifier NOT IN (SELECT identifier FROM ams_header WHERE identifier IS NOT NULL)
UNION ALL
SELECT 'ams_shipper' AS table_name, count(*) AS orphan_rows, count(DISTINCT identifier) AS orphan_bills
FROM ams_shipper WHERE identifier IS NOT NULL
  AND identifier NOT IN (SELECT identifier FROM ams_header WHERE identifier IS NOT NULL)
UNION ALL
SELECT 'ams_tariff' AS table_name, count(*) AS orphan_rows, count(DISTINCT identifier) AS orphan_bills
FROM ams_tariff WHERE identifier IS NOT NULL
  AND identifier NOT IN (SELECT identifier FROM ams_header WHERE identifier IS NOT NULL)
UNION ALL
SELECT 'ams_billgen' AS table_name, count(*) AS orphan_rows, count(DISTINCT identifier) AS orphan_bills
FROM ams_billgen WHERE identifier IS NOT NULL
  AND identifier NOT IN (SELECT identifier FROM ams_header WHERE identifier IS NOT NULL)
