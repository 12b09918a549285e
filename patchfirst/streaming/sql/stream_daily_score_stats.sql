SELECT
    score_date,
    count(*) AS observation_count,
    count(*) FILTER (epss_score >= 0.5) AS high_score_count,
    avg(epss_score) AS mean_score,
    max(epss_score) AS max_score
FROM (SELECT DISTINCT cve_id, score_date, epss_score FROM ${epss_judged_records} WHERE is_valid)
WHERE score_date IS NOT NULL
GROUP BY score_date
