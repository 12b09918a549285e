SELECT
    score_date,
    threshold_pct,
    count(*) AS case_count,
    count(*) FILTER (is_positive) AS positive_count,
    count(*) FILTER (epss_score >= threshold_pct / 100) AS flagged_count,
    count(*) FILTER (epss_score >= threshold_pct / 100 AND is_positive) AS hit_count,
    hit_count / nullif(positive_count, 0) AS coverage,
    hit_count / nullif(flagged_count, 0) AS efficiency
FROM (SELECT *, unnest([1, 10, 50, 90]) AS threshold_pct FROM ${backtest_cases})
GROUP BY score_date, threshold_pct
