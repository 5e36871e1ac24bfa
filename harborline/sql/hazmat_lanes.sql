-- Dangerous-goods items and bills per trimmed hazard class, lading port and unlading port.
WITH i AS (SELECT DISTINCT NULLIF(regexp_replace(hazmat_class, '^\s+|\s+$', '', 'g'), '') AS hazmat_class,
                  identifier, container_number, hazmat_sequence_number
           FROM ams_hazmat WHERE identifier IS NOT NULL),
l AS (SELECT DISTINCT identifier, foreign_port_of_lading, port_of_unlading FROM ams_header
      WHERE identifier IS NOT NULL)
SELECT i.hazmat_class, l.foreign_port_of_lading, l.port_of_unlading, count(*) AS items,
       count(DISTINCT i.identifier) AS bills
FROM i JOIN l USING (identifier) GROUP BY 1, 2, 3
