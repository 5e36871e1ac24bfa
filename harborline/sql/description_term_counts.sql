-- Every word of the cargo descriptions, its occurrences and its distinct bills.
WITH w AS (SELECT identifier, upper(unnest(regexp_extract_all(description_text, '\p{L}+'))) AS term
           FROM ams_cargodesc)
SELECT term, count(*) AS occurrences, count(DISTINCT identifier) AS bills FROM w GROUP BY term
