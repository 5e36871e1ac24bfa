WITH bills AS (
  SELECT identifier, sum(CASE WHEN weight_unit = 'Pounds' THEN weight / 2.2046 ELSE weight END) AS weight,
         strftime(min(actual_arrival_date), '%Y-%m') AS month
  FROM ams_header WHERE identifier IS NOT NULL GROUP BY identifier),
importers AS (
  SELECT DISTINCT identifier, upper(trim(regexp_replace(consignee_name, '\s+', ' ', 'g'))) AS consignee_key
  FROM ams_consignee WHERE identifier IS NOT NULL),
weights AS (
  SELECT consignee_key, coalesce(sum(weight) FILTER (WHERE month >= '2019-12'), 0)::DOUBLE AS recent_weight,
         coalesce(sum(weight) FILTER (WHERE month < '2019-12'), 0)::DOUBLE AS earlier_weight
  FROM importers JOIN bills USING (identifier)
  WHERE month BETWEEN '2019-06' AND '2020-05' AND consignee_key <> '' GROUP BY consignee_key)
SELECT *, round(recent_weight - earlier_weight)::BIGINT AS growth,
       row_number() OVER (ORDER BY round(recent_weight - earlier_weight) DESC, consignee_key) AS growth_rank
FROM weights
