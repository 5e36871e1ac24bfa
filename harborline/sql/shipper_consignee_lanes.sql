-- Bills, weight and months per shipper and consignee key sharing a bill.
WITH bills AS (
  SELECT identifier, sum(w) AS weight, strftime(min(actual_arrival_date), '%Y-%m') AS m,
         year(min(actual_arrival_date)) AS y
  FROM (SELECT identifier, actual_arrival_date,
               CASE WHEN weight_unit = 'Pounds' THEN weight / 2.2046e0 ELSE CAST(weight AS DOUBLE) END AS w
        FROM ams_header WHERE identifier IS NOT NULL)
  GROUP BY identifier),
ck AS (
  SELECT DISTINCT identifier, k FROM (
    SELECT identifier, NULLIF(upper(trim(regexp_replace(consignee_name, '\s+', ' ', 'g'))), '') AS k
    FROM ams_consignee WHERE identifier IS NOT NULL) WHERE k IS NOT NULL),
sk AS (
  SELECT DISTINCT identifier, k FROM (
    SELECT identifier, NULLIF(upper(trim(regexp_replace(notify_party_name, '\s+', ' ', 'g'))), '') AS k
    FROM ams_shipper WHERE identifier IS NOT NULL) WHERE k IS NOT NULL)
SELECT sk.k AS shipper_key, ck.k AS consignee_key, count(*) AS bills, sum(b.weight) AS total_weight,
       min(b.m) AS first_month, max(b.m) AS last_month
FROM sk JOIN ck ON sk.identifier = ck.identifier LEFT JOIN bills b ON b.identifier = sk.identifier
GROUP BY 1, 2
