SELECT
    cve_id, score_date, epss_score,
    if(epss_percentile BETWEEN 0 AND 1, epss_percentile, NULL) AS published_percentile,
    cume_dist() OVER (PARTITION BY score_date ORDER BY epss_score) AS computed_percentile
FROM ${epss_score_history}
