-- Total rows over the eleven manifest tables.
SELECT CAST((SELECT count(*) FROM ams_header) + (SELECT count(*) FROM ams_consignee)
     + (SELECT count(*) FROM ams_cargodesc) + (SELECT count(*) FROM ams_container)
     + (SELECT count(*) FROM ams_hazmat) + (SELECT count(*) FROM ams_hazmatclass)
     + (SELECT count(*) FROM ams_marksnumbers) + (SELECT count(*) FROM ams_notifyparty)
     + (SELECT count(*) FROM ams_shipper) + (SELECT count(*) FROM ams_tariff)
     + (SELECT count(*) FROM ams_billgen) AS BIGINT) AS rows_processed
