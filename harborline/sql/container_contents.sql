-- Distinct texts per bill and container, and the pieces of its distinct cargo lines.
WITH v AS (
  SELECT identifier, container_number, 'goods' AS kind, description_text AS value FROM ams_cargodesc
  UNION SELECT identifier, container_number, 'hs', harmonized_number FROM ams_tariff
  UNION SELECT identifier, container_number, 'hazmat', hazmat_code FROM ams_hazmat
  UNION SELECT identifier, container_number, 'seal', unnest([seal_number_1, seal_number_2]) FROM ams_container
  UNION SELECT identifier, container_number, 'mark', unnest([marks_and_numbers_1, marks_and_numbers_2, marks_and_numbers_3, marks_and_numbers_4, marks_and_numbers_5, marks_and_numbers_6, marks_and_numbers_7, marks_and_numbers_8])
        FROM ams_marksnumbers),
p AS (SELECT identifier, container_number, sum(piece_count) AS pieces FROM (SELECT DISTINCT * FROM ams_cargodesc) GROUP BY ALL)
SELECT v.identifier, v.container_number,
       coalesce(list(value ORDER BY value) FILTER (kind = 'goods' AND value <> ''), []) AS goods,
       CAST(coalesce(any_value(p.pieces), 0) AS BIGINT) AS pieces,
       coalesce(list(value ORDER BY value) FILTER (kind = 'hs' AND value <> ''), []) AS hs_codes,
       coalesce(list(value ORDER BY value) FILTER (kind = 'hazmat' AND value <> ''), []) AS hazmat_codes,
       coalesce(list(value ORDER BY value) FILTER (kind = 'seal' AND value <> ''), []) AS seals,
       coalesce(list(value ORDER BY value) FILTER (kind = 'mark' AND value <> ''), []) AS marks
FROM v LEFT JOIN p USING (identifier, container_number)
WHERE v.identifier IS NOT NULL AND v.container_number IS NOT NULL
GROUP BY v.identifier, v.container_number
