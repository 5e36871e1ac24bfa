-- Contact directory per notify party key.
WITH r AS (
  SELECT identifier, NULLIF(upper(trim(regexp_replace(notify_party_name, '\s+', ' ', 'g'))), '') AS k,
         comm_number_qualifier AS q, NULLIF(regexp_replace(comm_number, '^\s+|\s+$', '', 'g'), '') AS num,
         upper(NULLIF(regexp_replace(city, '^\s+|\s+$', '', 'g'), '')) AS city
  FROM ams_notifyparty WHERE identifier IS NOT NULL)
SELECT k AS party_key, count(DISTINCT identifier) AS bills,
       coalesce(list_sort(list(DISTINCT num) FILTER (WHERE q = 'TE' AND num IS NOT NULL)), []) AS phones,
       coalesce(list_sort(list(DISTINCT lower(num)) FILTER (WHERE q = 'EM' AND num IS NOT NULL)), []) AS emails,
       coalesce(list_sort(list(DISTINCT city) FILTER (WHERE city IS NOT NULL)), []) AS cities
FROM r WHERE k IS NOT NULL GROUP BY k
