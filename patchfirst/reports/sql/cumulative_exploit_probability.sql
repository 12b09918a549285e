WITH points AS ${epss_score_history},
days AS (
    SELECT
        cve_id,
        unnest(generate_series(min(score_date), max(score_date), INTERVAL 1 DAY))::DATE AS day
    FROM points
    GROUP BY cve_id
),
histories AS (
    SELECT
        days.cve_id,
        min(day) AS first_score_date,
        count(*) AS days_covered,
        last(epss_score ORDER BY day) AS last_score,
        1 - product(1 - epss_score / 30) AS past_probability
    FROM days
    ASOF JOIN points ON days.cve_id = points.cve_id AND day >= score_date
    GROUP BY days.cve_id
)
SELECT
    histories.*,
    date_added IS NOT NULL AS is_listed,
    if(is_listed, 1, greatest(past_probability, last_score)) AS composite_probability
FROM histories
LEFT JOIN ${kev_silver_refresh} USING (cve_id)
