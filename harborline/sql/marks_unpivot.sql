-- Distinct (bill, container, position, trimmed mark) of the eight marking columns.
SELECT DISTINCT identifier, container_number, CAST(position AS INTEGER) AS position, mark FROM (
  SELECT identifier, container_number, unnest(range(1, 9)) AS position,
         unnest([marks_and_numbers_1, marks_and_numbers_2, marks_and_numbers_3, marks_and_numbers_4,
                 marks_and_numbers_5, marks_and_numbers_6, marks_and_numbers_7, marks_and_numbers_8]) AS raw
  FROM ams_marksnumbers WHERE identifier IS NOT NULL),
  LATERAL (SELECT NULLIF(regexp_replace(raw, '^\s+|\s+$', '', 'g'), '') AS mark)
WHERE mark IS NOT NULL
