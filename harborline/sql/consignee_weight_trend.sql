-- Each importer's monthly weight beside its weight in the calendar month before.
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
monthly AS (
  SELECT ck.k, b.m, sum(b.weight) AS weight
  FROM ck JOIN bills b ON b.identifier = ck.identifier WHERE b.m IS NOT NULL GROUP BY 1, 2)
SELECT a.k AS consignee_key, a.m AS arrival_date_year_month, a.weight, p.weight AS prev_weight,
       a.weight - p.weight AS change
FROM monthly a LEFT JOIN monthly p
  ON p.k = a.k AND p.m = strftime(CAST(a.m || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
