-- Tariff-line weights in kilograms where the unit is exactly 'Pounds', every row.
SELECT identifier, description_sequence_number,
       CASE WHEN harmonized_weight_unit = 'Pounds' THEN harmonized_weight / 2.2046e0
            ELSE CAST(harmonized_weight AS DOUBLE) END AS harmonized_weight,
       CASE WHEN harmonized_weight_unit = 'Pounds' THEN 'Kilograms' ELSE harmonized_weight_unit END
           AS harmonized_weight_unit
FROM ams_tariff
