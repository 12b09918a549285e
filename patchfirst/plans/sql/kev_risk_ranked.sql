SELECT
    row_number() OVER (ORDER BY epss_score DESC NULLS LAST, date_added DESC, cve_id)::INT
        AS risk_rank,
    cve_id, vendor_project, product, vulnerability_name, date_added, due_date,
    (DATE '2026-02-05' - date_added)::INT AS days_since_added,
    coalesce(due_date < DATE '2026-02-05', false) AS is_past_due,
    known_ransomware_use, epss_score, epss_percentile, score_date AS epss_score_date, cwes
FROM ${kev_silver_refresh}
LEFT JOIN ${epss_silver_refresh} USING (cve_id)
