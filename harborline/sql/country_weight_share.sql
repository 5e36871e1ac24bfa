-- Share of each year's weight by consignee country (missing countries filled as published).
WITH bills AS (
  SELECT identifier, sum(w) AS weight, strftime(min(actual_arrival_date), '%Y-%m') AS m,
         year(min(actual_arrival_date)) AS y
  FROM (SELECT identifier, actual_arrival_date,
               CASE WHEN weight_unit = 'Pounds' THEN weight / 2.2046e0 ELSE CAST(weight AS DOUBLE) END AS w
        FROM ams_header WHERE identifier IS NOT NULL)
  GROUP BY identifier),
cc AS (
  SELECT DISTINCT c.identifier, coalesce(c.country_code, o.country_code, 'US') AS country_code
  FROM ams_consignee c LEFT JOIN ams_country_override o ON c.consignee_name = o.consignee_name
  WHERE c.identifier IS NOT NULL),
per AS (
  SELECT CAST(b.y AS INTEGER) AS year, cc.country_code, count(*) AS bills, sum(b.weight) AS total_weight
  FROM cc JOIN bills b ON b.identifier = cc.identifier WHERE b.y IS NOT NULL GROUP BY 1, 2)
SELECT year, country_code, bills, total_weight,
       total_weight / NULLIF(sum(total_weight) OVER (PARTITION BY year), 0) AS share
FROM per
