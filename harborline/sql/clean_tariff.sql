-- The published tariff: kilograms where pounds; keyed rows only.
SELECT identifier, container_number, description_sequence_number, harmonized_number, harmonized_value,
       CASE WHEN harmonized_weight_unit = 'Pounds' THEN harmonized_weight / 2.2046e0
            ELSE CAST(harmonized_weight AS DOUBLE) END AS harmonized_weight,
       CASE WHEN harmonized_weight_unit = 'Pounds' THEN 'Kilograms' ELSE harmonized_weight_unit END
           AS harmonized_weight_unit
FROM ams_tariff
WHERE identifier IS NOT NULL
