-- Bills and containers per vessel, unlading port and arrival day.
WITH h AS (SELECT DISTINCT vessel_name, port_of_unlading, actual_arrival_date, identifier FROM ams_header
           WHERE identifier IS NOT NULL AND vessel_name IS NOT NULL AND port_of_unlading IS NOT NULL
             AND actual_arrival_date IS NOT NULL),
cont AS (SELECT DISTINCT identifier, container_number FROM ams_container
         WHERE identifier IS NOT NULL AND container_number IS NOT NULL)
SELECT h.vessel_name, h.port_of_unlading, h.actual_arrival_date, count(DISTINCT h.identifier) AS bills,
       count(cont.container_number) AS containers
FROM h LEFT JOIN cont USING (identifier)
GROUP BY 1, 2, 3
