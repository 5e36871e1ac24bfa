-- Port-month weight totals with port subtotals and a grand total.
SELECT foreign_port_of_lading, m AS arrival_date_year_month,
       CAST(grouping(foreign_port_of_lading) + grouping(m) AS INTEGER) AS grouping_level,
       sum(w) AS sum_weight, count(*) AS header_rows
FROM (SELECT foreign_port_of_lading, strftime(actual_arrival_date, '%Y-%m') AS m, CASE WHEN weight_unit = 'Pounds' THEN weight / 2.2046e0 ELSE CAST(weight AS DOUBLE) END AS w FROM ams_header)
GROUP BY ROLLUP (foreign_port_of_lading, m)
