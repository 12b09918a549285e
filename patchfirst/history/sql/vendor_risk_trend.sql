SELECT
    rank_date,
    vendor_project,
    count(*) AS entry_count,
    count(epss_score) AS scored_count,
    count(*) FILTER (epss_score >= 0.5) AS high_score_count,
    sum(epss_score) AS expected_exploited,
    1 - product(1 - epss_score) AS any_exploit_probability
FROM ${daily_rank_history}
GROUP BY rank_date, vendor_project
