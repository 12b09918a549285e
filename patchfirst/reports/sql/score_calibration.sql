SELECT
    model_version,
    least(floor(epss_score::DECIMAL(18, 12) * 10), 9)::INT AS score_bin,
    count(*) AS case_count,
    count(*) FILTER (is_positive) AS positive_count,
    avg(epss_score) AS mean_score,
    positive_count / case_count AS observed_rate,
    avg(pow(epss_score - is_positive::INT, 2)) AS brier_score
FROM ${backtest_cases}
GROUP BY model_version, score_bin
