-- Tariff lines, bills and kilograms per HS chapter.
SELECT CASE WHEN length(regexp_replace(harmonized_number, '[^0-9]', '', 'g')) >= 6
            THEN substr(regexp_replace(harmonized_number, '[^0-9]', '', 'g'), 1, 2) END AS hs_chapter,
       count(*) AS lines, count(DISTINCT identifier) AS bills,
       sum(CASE WHEN harmonized_weight_unit = 'Pounds' THEN harmonized_weight / 2.2046e0
                ELSE CAST(harmonized_weight AS DOUBLE) END) AS total_weight
FROM ams_tariff WHERE identifier IS NOT NULL GROUP BY 1
