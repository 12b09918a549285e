-- The judged records of both feeds.
SELECT 'kev' AS source, * FROM ${kev_judged_records}
UNION ALL BY NAME
SELECT 'epss' AS source, * FROM ${epss_judged_records}
