-- Distinct (term, bill) where a cargo description holds the term as a whole word.
SELECT DISTINCT 'BATTERIES' AS term, identifier FROM ams_cargodesc
WHERE identifier IS NOT NULL AND regexp_matches(' ' || upper(description_text) || ' ', '[^\p{L}\p{Nd}]BATTERIES[^\p{L}\p{Nd}]')
UNION ALL
SELECT DISTINCT 'TILES', identifier FROM ams_cargodesc
WHERE identifier IS NOT NULL AND regexp_matches(' ' || upper(description_text) || ' ', '[^\p{L}\p{Nd}]TILES[^\p{L}\p{Nd}]')
UNION ALL
SELECT DISTINCT 'SOFAS', identifier FROM ams_cargodesc
WHERE identifier IS NOT NULL AND regexp_matches(' ' || upper(description_text) || ' ', '[^\p{L}\p{Nd}]SOFAS[^\p{L}\p{Nd}]')
UNION ALL
SELECT DISTINCT 'LITHIUM', identifier FROM ams_cargodesc
WHERE identifier IS NOT NULL AND regexp_matches(' ' || upper(description_text) || ' ', '[^\p{L}\p{Nd}]LITHIUM[^\p{L}\p{Nd}]')
