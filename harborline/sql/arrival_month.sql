-- Actual arrival month as yyyy-MM, every header row.
SELECT identifier, actual_arrival_date, strftime(actual_arrival_date, '%Y-%m') AS arrival_date_year_month
FROM ams_header
