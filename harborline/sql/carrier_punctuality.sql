-- Carriers per arrival year: distinct arrivals, late share, mean delay and punctuality rank.
WITH a AS (SELECT DISTINCT identifier, carrier_code, estimated_arrival_date, actual_arrival_date
           FROM ams_header WHERE identifier IS NOT NULL AND estimated_arrival_date IS NOT NULL
             AND actual_arrival_date IS NOT NULL),
p AS (SELECT carrier_code, CAST(year(actual_arrival_date) AS INTEGER) AS year, count(*) AS arrivals,
             avg(CASE WHEN actual_arrival_date - estimated_arrival_date > 0 THEN 1.0 ELSE 0.0 END) AS late_share,
             avg(actual_arrival_date - estimated_arrival_date) AS avg_delay
      FROM a GROUP BY 1, 2)
SELECT *, CAST(rank() OVER (PARTITION BY year ORDER BY late_share, avg_delay) AS INTEGER) AS punctuality_rank
FROM p
