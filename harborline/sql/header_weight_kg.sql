-- Header weights in kilograms where the unit is exactly 'Pounds', every row.
SELECT identifier,
       CASE WHEN weight_unit = 'Pounds' THEN weight / 2.2046e0 ELSE CAST(weight AS DOUBLE) END AS weight,
       CASE WHEN weight_unit = 'Pounds' THEN 'Kilograms' ELSE weight_unit END AS weight_unit
FROM ams_header
