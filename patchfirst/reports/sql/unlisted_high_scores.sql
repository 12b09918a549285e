SELECT
    cve_id, epss_score, epss_percentile, score_date,
    coalesce(cve_id IN (SELECT cve_id FROM ${kev_quarantine}), false) AS in_quarantine
FROM ${epss_silver_refresh}
ANTI JOIN ${kev_silver_refresh} USING (cve_id)
WHERE epss_score >= 0.5
