WITH entries AS (
    SELECT cve_id, vendor_project, date_added, place > 1 AS entry_is_fallback
    FROM ${kev_judged_records}
    WHERE is_valid
    QUALIFY place = min(place) OVER (PARTITION BY cve_id)
),
scores AS (
    SELECT cve_id, epss_score, score_date, place > 1 AS is_fallback
    FROM ${epss_judged_records}
    WHERE is_valid
    QUALIFY place = min(place) OVER (PARTITION BY cve_id)
)
SELECT
    row_number() OVER (ORDER BY epss_score DESC NULLS LAST, date_added DESC, cve_id)::INT
        AS risk_rank,
    cve_id, vendor_project, date_added, epss_score, score_date AS epss_score_date,
    entry_is_fallback,
    coalesce(is_fallback, false) AS score_is_fallback
FROM entries
LEFT JOIN scores USING (cve_id)
