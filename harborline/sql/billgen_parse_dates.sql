-- Bill-of-lading text dates parsed strictly as yyyy-MM-dd, every row.
SELECT identifier,
       CASE WHEN regexp_full_match(trade_update_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(trade_update_date, '%Y-%m-%d') AS DATE) END AS trade_update_date,
       CASE WHEN regexp_full_match(run_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(run_date, '%Y-%m-%d') AS DATE) END AS run_date
FROM ams_billgen
