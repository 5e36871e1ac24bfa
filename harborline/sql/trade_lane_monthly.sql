-- Bills and weight per lading port, unlading port and arrival month.
SELECT foreign_port_of_lading, port_of_unlading, strftime(actual_arrival_date, '%Y-%m') AS arrival_date_year_month,
       count(DISTINCT identifier) AS bills, sum(CASE WHEN weight_unit = 'Pounds' THEN weight / 2.2046e0 ELSE CAST(weight AS DOUBLE) END) AS total_weight
FROM ams_header WHERE identifier IS NOT NULL
GROUP BY 1, 2, 3
