-- Both arrival columns are already dates, so they pass through.
SELECT identifier, estimated_arrival_date, actual_arrival_date FROM ams_header
