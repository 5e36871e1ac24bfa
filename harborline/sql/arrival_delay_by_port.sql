-- Punctuality per unlading port and arrival month over distinct arrivals.
WITH a AS (SELECT DISTINCT identifier, port_of_unlading, estimated_arrival_date, actual_arrival_date
           FROM ams_header WHERE identifier IS NOT NULL AND estimated_arrival_date IS NOT NULL
             AND actual_arrival_date IS NOT NULL)
SELECT port_of_unlading, strftime(actual_arrival_date, '%Y-%m') AS arrival_date_year_month,
       count(*) AS arrivals, avg(actual_arrival_date - estimated_arrival_date) AS avg_delay,
       avg(CASE WHEN actual_arrival_date - estimated_arrival_date > 0 THEN 1.0 ELSE 0.0 END) AS late_share,
       CAST(max(actual_arrival_date - estimated_arrival_date) AS INTEGER) AS max_delay
FROM a GROUP BY 1, 2
