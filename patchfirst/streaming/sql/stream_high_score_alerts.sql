SELECT
    cve_id, vendor_project, due_date, known_ransomware_use,
    min(score_date) AS first_high_date,
    max(score_date) AS last_high_date,
    max(epss_score) AS peak_score
FROM ${epss_typed_records}
JOIN ${kev_silver_refresh} USING (cve_id)
WHERE score_date IS NOT NULL AND epss_score BETWEEN 0.5 AND 1
GROUP BY ALL
