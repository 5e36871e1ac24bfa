-- Per lading port and month, the weight over that calendar month and the two before.
WITH p AS (SELECT foreign_port_of_lading, strftime(actual_arrival_date, '%Y-%m') AS m, sum(CASE WHEN weight_unit = 'Pounds' THEN weight / 2.2046e0 ELSE CAST(weight AS DOUBLE) END) AS s
           FROM ams_header GROUP BY 1, 2),
q AS (SELECT *, CAST(substr(m, 1, 4) AS INTEGER) * 12 + CAST(substr(m, 6, 2) AS INTEGER) AS mi FROM p
      WHERE foreign_port_of_lading IS NOT NULL AND m IS NOT NULL)
SELECT a.foreign_port_of_lading, a.m AS arrival_date_year_month, sum(b.s) AS sum_weight_3m
FROM q a JOIN q b ON a.foreign_port_of_lading = b.foreign_port_of_lading AND b.mi BETWEEN a.mi - 2 AND a.mi
GROUP BY 1, 2
