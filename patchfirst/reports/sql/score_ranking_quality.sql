WITH placed AS (
    SELECT
        score_date, is_positive,
        count(*) FILTER (NOT is_positive) OVER rising
            - count(*) FILTER (NOT is_positive) OVER (PARTITION BY score_date, epss_score) / 2
            AS outscored,
        avg(is_positive::INT) OVER falling AS precision_here
    FROM ${backtest_cases}
    WINDOW
        rising AS (PARTITION BY score_date ORDER BY epss_score),
        falling AS (PARTITION BY score_date ORDER BY epss_score DESC)
)
SELECT
    score_date,
    count(*) AS case_count,
    count(*) FILTER (is_positive) AS positive_count,
    avg(outscored) FILTER (is_positive) / nullif(case_count - positive_count, 0) AS roc_auc,
    avg(precision_here) FILTER (is_positive) AS average_precision
FROM placed
GROUP BY score_date
