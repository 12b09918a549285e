SELECT
    vendor_project,
    CASE
        WHEN due_date IS NULL THEN 'no_due_date'
        WHEN DATE '2026-02-05' - due_date > 365 THEN 'over_365'
        WHEN DATE '2026-02-05' - due_date > 90 THEN '91_365'
        WHEN DATE '2026-02-05' - due_date > 30 THEN '31_90'
        WHEN is_past_due THEN '1_30'
        ELSE 'not_due'
    END AS bucket,
    count(*) AS entry_count,
    count(*) FILTER (known_ransomware_use) AS ransomware_count,
    count(*) FILTER (epss_score >= 0.5) AS high_score_count,
    min(risk_rank) AS best_rank
FROM ${kev_risk_ranked}
GROUP BY vendor_project, bucket
