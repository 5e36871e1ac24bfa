-- Bills, tariff lines, kilograms and kilogram share per importer key and HS chapter.
WITH ck AS (
  SELECT DISTINCT identifier, k FROM (
    SELECT identifier, NULLIF(upper(trim(regexp_replace(consignee_name, '\s+', ' ', 'g'))), '') AS k
    FROM ams_consignee WHERE identifier IS NOT NULL) WHERE k IS NOT NULL),
t AS (
  SELECT identifier,
         CASE WHEN length(regexp_replace(harmonized_number, '[^0-9]', '', 'g')) >= 6
              THEN substr(regexp_replace(harmonized_number, '[^0-9]', '', 'g'), 1, 2) END AS hs_chapter,
         CASE WHEN harmonized_weight_unit = 'Pounds' THEN harmonized_weight / 2.2046e0
              ELSE CAST(harmonized_weight AS DOUBLE) END AS w
  FROM ams_tariff WHERE identifier IS NOT NULL),
m AS (
  SELECT ck.k AS consignee_key, t.hs_chapter, count(DISTINCT t.identifier) AS bills, count(*) AS tariff_lines,
         sum(t.w) AS total_weight
  FROM t JOIN ck USING (identifier) GROUP BY 1, 2)
SELECT *, total_weight / NULLIF(sum(total_weight) OVER (PARTITION BY consignee_key), 0) AS share FROM m
