WITH kev_raw AS ${kev_bronze_ingest}, epss_raw AS ${epss_bronze_ingest}
SELECT 'bronze' AS layer, 'kev_raw' AS table_name, 'bronze' AS quality, count(*) AS row_count
FROM kev_raw
UNION ALL SELECT 'bronze', 'epss_raw', 'bronze', count(*) FROM epss_raw
UNION ALL SELECT 'silver', 'kev', 'silver', count(*) FROM ${kev_silver_refresh}
UNION ALL SELECT 'silver', 'epss', 'silver', count(*) FROM ${epss_silver_refresh}
UNION ALL SELECT 'silver', 'kev_quarantine', 'quarantine', count(*) FROM ${kev_quarantine}
UNION ALL SELECT 'silver', 'epss_quarantine', 'quarantine', count(*) FROM ${epss_quarantine}
UNION ALL SELECT 'gold', 'kev_risk_ranked', 'gold', count(*) FROM ${kev_risk_ranked}
UNION ALL SELECT 'gold', 'vendor_summary', 'gold', count(*) FROM ${vendor_summary}
