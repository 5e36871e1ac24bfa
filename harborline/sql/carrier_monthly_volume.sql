-- Bills, weight and containers per carrier and arrival month.
WITH h AS (SELECT carrier_code, strftime(actual_arrival_date, '%Y-%m') AS m, identifier, CASE WHEN weight_unit = 'Pounds' THEN weight / 2.2046e0 ELSE CAST(weight AS DOUBLE) END AS w
           FROM ams_header WHERE identifier IS NOT NULL),
cont AS (SELECT DISTINCT identifier, container_number FROM ams_container
         WHERE identifier IS NOT NULL AND container_number IS NOT NULL),
g AS (SELECT carrier_code, m, count(DISTINCT identifier) AS bills, sum(w) AS total_weight
      FROM h GROUP BY 1, 2),
c AS (SELECT gb.carrier_code, gb.m, count(*) AS containers
      FROM (SELECT DISTINCT carrier_code, m, identifier FROM h) gb JOIN cont USING (identifier)
      GROUP BY 1, 2)
SELECT g.carrier_code, g.m AS arrival_date_year_month, g.bills, g.total_weight,
       coalesce(c.containers, 0) AS containers
FROM g LEFT JOIN c ON g.carrier_code IS NOT DISTINCT FROM c.carrier_code AND g.m IS NOT DISTINCT FROM c.m
