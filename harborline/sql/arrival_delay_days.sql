-- Actual minus estimated arrival in days, every header row.
SELECT identifier, estimated_arrival_date, actual_arrival_date,
       CAST(actual_arrival_date - estimated_arrival_date AS INTEGER) AS date_diff
FROM ams_header
