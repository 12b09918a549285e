WITH numbered AS (
    SELECT
        *,
        count(*) FILTER (epss_score < 0.5) OVER (PARTITION BY cve_id ORDER BY score_date)
            AS episode,
        max(score_date) OVER (PARTITION BY cve_id) AS last_date
    FROM ${epss_score_history}
)
SELECT
    cve_id,
    min(score_date) AS start_date,
    max(score_date) AS end_date,
    count(*) AS point_count,
    max(epss_score) AS peak_score,
    first(score_date ORDER BY epss_score DESC, score_date) AS peak_date,
    max(score_date) = max(last_date) AS is_ongoing
FROM numbered
WHERE epss_score >= 0.5
GROUP BY cve_id, episode
