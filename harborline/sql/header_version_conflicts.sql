-- Bills with two or more distinct header rows.
WITH v AS (SELECT *, count(*) AS n FROM ams_header WHERE identifier IS NOT NULL GROUP BY ALL)
SELECT identifier, sum(n) AS header_rows, count(*) AS versions, count(DISTINCT weight) AS weights,
       list_sort(list(DISTINCT record_status_indicator) FILTER (WHERE record_status_indicator IS NOT NULL))
           AS statuses
FROM v GROUP BY identifier HAVING count(*) >= 2
