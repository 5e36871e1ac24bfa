-- Container load status spelled out, UNKNOWN otherwise.
SELECT identifier, container_number, load_status,
       CASE load_status WHEN 'L' THEN 'LOADED' WHEN 'E' THEN 'EMPTY' ELSE 'UNKNOWN' END AS load_state
FROM ams_container
