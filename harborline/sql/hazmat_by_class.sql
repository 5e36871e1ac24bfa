-- Items, bills and containers per trimmed hazard class.
WITH i AS (SELECT DISTINCT NULLIF(regexp_replace(hazmat_class, '^\s+|\s+$', '', 'g'), '') AS hazmat_class,
                  identifier, container_number, hazmat_sequence_number
           FROM ams_hazmat WHERE identifier IS NOT NULL)
SELECT hazmat_class, count(*) AS items, count(DISTINCT identifier) AS bills,
       count(DISTINCT (identifier, container_number)) FILTER (WHERE container_number IS NOT NULL) AS containers
FROM i GROUP BY 1
