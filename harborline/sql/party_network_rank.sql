-- PageRank fixed point of the shipper-to-consignee network (damping 0.85, dangling rank spread evenly).
-- Shippers only send and consignees only receive, so every shipper has rank x = 1 / (N + 0.85 * S)
-- and a consignee x * (1 + 0.85 * sum of w / out(shipper) over its incoming edges).
WITH s AS (SELECT identifier, NULLIF(upper(trim(regexp_replace(notify_party_name, '\s+', ' ', 'g'))), '') AS k
           FROM ams_shipper),
c AS (SELECT identifier, NULLIF(upper(trim(regexp_replace(consignee_name, '\s+', ' ', 'g'))), '') AS k
      FROM ams_consignee),
nodes AS (SELECT DISTINCT 'shipper' AS role, k FROM s WHERE k IS NOT NULL
          UNION SELECT DISTINCT 'consignee', k FROM c WHERE k IS NOT NULL),
w AS (SELECT s.k AS sk, c.k AS ck, count(DISTINCT s.identifier) AS w
      FROM s JOIN c ON s.identifier = c.identifier
      WHERE s.k IS NOT NULL AND c.k IS NOT NULL AND s.identifier IS NOT NULL GROUP BY 1, 2),
o AS (SELECT sk, sum(w) AS out FROM w GROUP BY sk),
f AS (SELECT w.ck, sum(w.w / o.out) AS f FROM w JOIN o USING (sk) GROUP BY w.ck),
x AS (SELECT 1.0 / ((SELECT count(*) FROM nodes) + 0.85 * (SELECT count(*) FROM o)) AS x)
SELECT n.role, n.k AS party_key,
       (SELECT x FROM x) * (1 + 0.85 * coalesce(CASE WHEN n.role = 'consignee' THEN f.f END, 0)) AS rank
FROM nodes n LEFT JOIN f ON n.k = f.ck
