-- First-time and active importers per month.
WITH bills AS (
  SELECT identifier, sum(w) AS weight, strftime(min(actual_arrival_date), '%Y-%m') AS m,
         year(min(actual_arrival_date)) AS y
  FROM (SELECT identifier, actual_arrival_date,
               CASE WHEN weight_unit = 'Pounds' THEN weight / 2.2046e0 ELSE CAST(weight AS DOUBLE) END AS w
        FROM ams_header WHERE identifier IS NOT NULL)
  GROUP BY identifier),
ck AS (
  SELECT DISTINCT identifier, k FROM (
    SELECT identifier, NULLIF(upper(trim(regexp_replace(consignee_name, '\s+', ' ', 'g'))), '') AS k
    FROM ams_consignee WHERE identifier IS NOT NULL) WHERE k IS NOT NULL),
active AS (SELECT DISTINCT ck.k, b.m FROM ck JOIN bills b ON b.identifier = ck.identifier WHERE b.m IS NOT NULL),
first AS (SELECT k, min(m) AS m FROM active GROUP BY k)
SELECT a.m AS arrival_date_year_month,
       (SELECT count(*) FROM first f WHERE f.m = a.m) AS new_consignees,
       count(*) AS active_consignees
FROM active a GROUP BY a.m
