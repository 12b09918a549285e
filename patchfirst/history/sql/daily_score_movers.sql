WITH moves AS (
    SELECT
        *,
        lag(score_date) OVER series AS previous_date,
        lag(epss_score) OVER series AS previous_score,
        round(epss_score::DECIMAL(18, 12) - previous_score::DECIMAL(18, 12), 5)::DOUBLE AS rise
    FROM ${epss_score_history}
    WINDOW series AS (PARTITION BY cve_id ORDER BY score_date)
)
SELECT
    score_date,
    row_number() OVER (PARTITION BY score_date ORDER BY rise DESC, cve_id)::INT AS mover_rank,
    cve_id, epss_score, previous_date, previous_score, rise,
    coalesce(date_added <= score_date, false) AS was_listed
FROM moves
LEFT JOIN ${kev_silver_refresh} USING (cve_id)
WHERE rise > 0
QUALIFY mover_rank <= 20
