-- Each lading port's weight per arrival month and its share of the port's weight that year.
WITH p AS (
  SELECT foreign_port_of_lading, strftime(actual_arrival_date, '%Y-%m') AS m,
         sum(CASE WHEN weight_unit = 'Pounds' THEN weight / 2.2046e0 ELSE CAST(weight AS DOUBLE) END) AS s
  FROM ams_header GROUP BY 1, 2)
SELECT foreign_port_of_lading, CAST(substr(m, 1, 4) AS INTEGER) AS year, m AS arrival_date_year_month,
       s AS sum_weight, s / NULLIF(sum(s) OVER (PARTITION BY foreign_port_of_lading, substr(m, 1, 4)), 0)
           AS share_of_year
FROM p WHERE foreign_port_of_lading IS NOT NULL AND m IS NOT NULL
