WITH kev_raw AS ${kev_bronze_ingest}, epss_raw AS ${epss_bronze_ingest}
SELECT * FROM ${kev_risk_ranked}
