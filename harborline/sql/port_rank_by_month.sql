-- Lading ports ranked by weight within each arrival month, ties sharing a rank.
WITH p AS (SELECT foreign_port_of_lading, strftime(actual_arrival_date, '%Y-%m') AS m, sum(CASE WHEN weight_unit = 'Pounds' THEN weight / 2.2046e0 ELSE CAST(weight AS DOUBLE) END) AS s
           FROM ams_header GROUP BY 1, 2)
SELECT m AS arrival_date_year_month, foreign_port_of_lading, s AS sum_weight,
       CAST(rank() OVER (PARTITION BY m ORDER BY s DESC) AS INTEGER) AS port_rank
FROM p WHERE foreign_port_of_lading IS NOT NULL AND m IS NOT NULL AND s IS NOT NULL
