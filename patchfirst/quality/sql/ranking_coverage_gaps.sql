WITH ranking AS ${kev_risk_ranked},
newest_dump AS (SELECT make_timestamp(epoch_us(max(file_modified_at))) FROM kev_raw),
newest_day AS (SELECT max(score_date) FROM ${epss_silver_refresh}),
gaps AS (
    SELECT
        cve_id,
        'not_in_newest_catalog' AS gap,
        (FROM newest_dump)::DATE - make_timestamp(epoch_us(file_modified_at))::DATE AS days_behind
    FROM ${kev_silver_refresh}
    WHERE make_timestamp(epoch_us(file_modified_at)) < (FROM newest_dump)
    UNION ALL
    SELECT cve_id, 'score_quarantined', NULL FROM ${epss_quarantine}
    UNION ALL
    SELECT cve_id, 'never_scored', NULL FROM ranking ANTI JOIN ${epss_typed_records} USING (cve_id)
    UNION ALL
    SELECT cve_id, 'score_undated', NULL FROM ranking
    WHERE epss_score IS NOT NULL AND epss_score_date IS NULL
    UNION ALL
    SELECT cve_id, 'score_stale', (FROM newest_day) - epss_score_date FROM ranking
    WHERE epss_score_date < (FROM newest_day)
)
SELECT cve_id, gap, risk_rank, vendor_project, days_behind::INT AS days_behind
FROM gaps
JOIN ranking USING (cve_id)
