-- Distinct containers per bill arrival month, length and load status.
WITH months AS (
  SELECT identifier, strftime(min(actual_arrival_date), '%Y-%m') AS m
  FROM ams_header WHERE identifier IS NOT NULL GROUP BY 1),
boxes AS (
  SELECT DISTINCT identifier, container_number, container_length, load_status FROM ams_container
  WHERE identifier IS NOT NULL AND container_number IS NOT NULL)
SELECT m.m AS arrival_date_year_month, b.container_length, b.load_status,
       count(DISTINCT (b.identifier, b.container_number)) AS containers
FROM boxes b LEFT JOIN months m USING (identifier)
GROUP BY 1, 2, 3
