-- Name keys grouped into companies through shared address keys (transitive closure), with their bills.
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
comp AS (SELECT node AS name_key, min(label) AS entity_id FROM reach GROUP BY node)
SELECT c.name_key, c.entity_id, b.entity_bills
FROM comp c JOIN (SELECT comp.entity_id, count(DISTINCT r.identifier) AS entity_bills
                  FROM r JOIN comp ON r.nk = comp.name_key GROUP BY comp.entity_id) b USING (entity_id)
