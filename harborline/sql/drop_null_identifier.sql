-- Container rows with a shipment key.
SELECT * FROM ams_container WHERE identifier IS NOT NULL
