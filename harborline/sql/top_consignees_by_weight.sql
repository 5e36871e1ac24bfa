-- The hundred heaviest importers per arrival year, ties by key.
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
per_year AS (
  SELECT b.y AS year, ck.k AS consignee_key, sum(b.weight) AS total_weight, count(*) AS bills
  FROM ck JOIN bills b ON b.identifier = ck.identifier
  WHERE b.y IS NOT NULL
  GROUP BY 1, 2 HAVING sum(b.weight) IS NOT NULL)
SELECT CAST(year AS INTEGER) AS year, CAST(rank AS INTEGER) AS rank, consignee_key, total_weight, bills FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY total_weight DESC, consignee_key) AS rank
  FROM per_year) WHERE rank <= 100
