WITH points AS ${epss_score_history}
SELECT
    point.cve_id, point.score_date, point.epss_score,
    count(*) FILTER (past.score_date > point.score_date - 7) AS points_7d,
    avg(past.epss_score) FILTER (past.score_date > point.score_date - 7) AS mean_7d,
    min(past.epss_score) FILTER (past.score_date > point.score_date - 30) AS min_30d,
    max(past.epss_score) FILTER (past.score_date > point.score_date - 30) AS max_30d,
    arg_max(past.epss_score, past.score_date) FILTER (past.score_date <= point.score_date - 7)
        AS score_week_ago
FROM points AS point
JOIN points AS past ON past.cve_id = point.cve_id AND past.score_date <= point.score_date
GROUP BY point.cve_id, point.score_date, point.epss_score
