-- The two exact aliases of the place of receipt resolved, every header row.
SELECT identifier,
       CASE place_of_receipt WHEN 'SHANGHAI' THEN 'SHANGHAI,CHINA' WHEN 'CNTAO' THEN 'QINGDAO'
            ELSE place_of_receipt END AS place_of_receipt
FROM ams_header
