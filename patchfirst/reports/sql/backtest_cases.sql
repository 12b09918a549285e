-- The points of ids not yet listed, and whether a listing followed within thirty days.
SELECT
    score_date, model_version, epss_score,
    coalesce(date_added - score_date BETWEEN 1 AND 30, false) AS is_positive
FROM ${epss_score_history}
LEFT JOIN ${kev_silver_refresh} USING (cve_id)
WHERE score_date <= DATE '2026-01-01' AND coalesce(date_added > score_date, true)
