-- Bills and shipped weight per resolved consignee company (names linked through shared addresses).
WITH RECURSIVE r AS (
  SELECT identifier, NULLIF(regexp_replace(upper(consignee_name), '[^\p{L}\p{Nd}]', '', 'g'), '') AS nk,
         CASE WHEN consignee_address_1 IS NOT NULL AND zip_code IS NOT NULL
              THEN regexp_replace(upper(consignee_address_1), '[^\p{L}\p{Nd}]', '', 'g') || '|'
                   || regexp_replace(upper(zip_code), '[^\p{L}\p{Nd}]', '', 'g') END AS ak
  FROM ams_consignee WHERE identifier IS NOT NULL),
names AS (SELECT DISTINCT nk FROM r WHERE nk IS NOT NULL),
links AS (SELECT DISTINCT a.nk AS a, b.nk AS b FROM r a JOIN r b ON a.ak = b.ak
          WHERE a.nk IS NOT NULL AND b.nk IS NOT NULL AND a.nk <> b.nk),
reach(node, label) AS (
  SELECT nk, nk FROM names
  UNION
  SELECT l.b, reach.label FROM reach JOIN links l ON reach.node = l.a),
comp AS (SELECT node AS name_key, min(label) AS entity_id FROM reach GROUP BY node),
bw AS (SELECT identifier, sum(CASE WHEN weight_unit = 'Pounds' THEN weight / 2.2046e0 ELSE CAST(weight AS DOUBLE) END) AS weight FROM ams_header WHERE identifier IS NOT NULL GROUP BY 1),
eb AS (SELECT DISTINCT comp.entity_id, r.identifier FROM r JOIN comp ON r.nk = comp.name_key)
SELECT s.entity_id, s.spellings, b.bills, b.total_weight
FROM (SELECT entity_id, count(*) AS spellings FROM comp GROUP BY 1) s
JOIN (SELECT eb.entity_id, count(*) AS bills, sum(bw.weight) AS total_weight
      FROM eb LEFT JOIN bw USING (identifier) GROUP BY 1) b USING (entity_id)
