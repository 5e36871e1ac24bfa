-- One row per bill in the header with counts from each child table.
WITH h AS (SELECT identifier, count(*) AS header_rows FROM ams_header WHERE identifier IS NOT NULL GROUP BY 1),
cd AS (SELECT identifier, count(*) AS n, sum(piece_count) AS p
       FROM (SELECT DISTINCT * FROM ams_cargodesc WHERE identifier IS NOT NULL) GROUP BY 1),
ct AS (SELECT identifier, count(DISTINCT container_number) AS n FROM ams_container
       WHERE identifier IS NOT NULL GROUP BY 1),
hz AS (SELECT identifier, count(*) AS n FROM (SELECT DISTINCT * FROM ams_hazmat WHERE identifier IS NOT NULL) GROUP BY 1),
tf AS (SELECT identifier, count(*) AS n FROM (SELECT DISTINCT * FROM ams_tariff WHERE identifier IS NOT NULL) GROUP BY 1)
SELECT h.identifier, h.header_rows, coalesce(cd.n, 0) AS cargo_lines,
       CAST(coalesce(cd.p, 0) AS BIGINT) AS total_pieces, coalesce(ct.n, 0) AS containers,
       coalesce(hz.n, 0) AS hazmat_items, coalesce(tf.n, 0) AS tariff_lines
FROM h LEFT JOIN cd USING (identifier) LEFT JOIN ct USING (identifier)
       LEFT JOIN hz USING (identifier) LEFT JOIN tf USING (identifier)
