-- First twenty rows of the consignee weight summary in key order, NULLs last.
WITH h AS (
  SELECT identifier, foreign_port_of_lading, actual_arrival_date,
         CASE WHEN weight_unit = 'Pounds' THEN weight / 2.2046e0 ELSE CAST(weight AS DOUBLE) END AS weight
  FROM ams_header),
hc AS (
  SELECT coalesce(h.identifier, c.identifier) AS identifier, h.foreign_port_of_lading,
         h.actual_arrival_date, h.weight, c.consignee_name
  FROM h FULL OUTER JOIN ams_consignee c ON h.identifier = c.identifier),
hcd AS (
  SELECT coalesce(hc.identifier, d.identifier) AS identifier, hc.foreign_port_of_lading,
         hc.actual_arrival_date, hc.weight, hc.consignee_name, d.description_text
  FROM hc FULL OUTER JOIN ams_cargodesc d ON hc.identifier = d.identifier),
hcds AS (
  SELECT hcd.*, s.notify_party_name
  FROM hcd FULL OUTER JOIN ams_shipper s ON hcd.identifier = s.identifier)
SELECT consignee_name, foreign_port_of_lading, notify_party_name, description_text,
       strftime(actual_arrival_date, '%Y-%m') AS arrival_date_year_month,
       sum(weight) AS sum_weight, avg(weight) AS average_weight, max(weight) AS max_weight,
       min(weight) AS min_weight
FROM hcds
GROUP BY 1, 2, 3, 4, 5
ORDER BY 1 ASC NULLS LAST, 2 ASC NULLS LAST, 3 ASC NULLS LAST, 4 ASC NULLS LAST, 5 ASC NULLS LAST
LIMIT 20
