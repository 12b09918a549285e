WITH pairs AS (
    SELECT
        lag(model_version) OVER series AS old_version,
        model_version AS new_version,
        lag(epss_score) OVER series AS old_score,
        epss_score AS new_score
    FROM ${epss_score_history}
    WINDOW series AS (PARTITION BY cve_id ORDER BY score_date)
)
SELECT
    old_version,
    new_version,
    count(*) AS pair_count,
    avg(old_score) AS mean_old_score,
    avg(new_score) AS mean_new_score,
    avg(abs(new_score - old_score)) AS mean_abs_change,
    count(*) FILTER (old_score < 0.5 AND new_score >= 0.5) AS became_high,
    count(*) FILTER (old_score >= 0.5 AND new_score < 0.5) AS left_high
FROM pairs
WHERE old_version IS NOT NULL AND new_version IS NOT NULL
GROUP BY old_version, new_version
