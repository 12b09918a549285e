WITH firsts AS (
    SELECT * FROM ${epss_score_history}
    WHERE score_date <= DATE '2026-02-05'
    QUALIFY score_date = min(score_date) OVER (PARTITION BY cve_id)
),
watched AS (
    SELECT
        CASE
            WHEN epss_score >= 0.5 THEN 50
            WHEN epss_score >= 0.1 THEN 10
            WHEN epss_score >= 0.01 THEN 1
            ELSE 0
        END AS band_pct,
        coalesce(date_added <= DATE '2026-02-05', false) AS is_listed,
        (if(is_listed, date_added, DATE '2026-02-05') - score_date)::INT AS days
    FROM firsts
    LEFT JOIN ${kev_silver_refresh} USING (cve_id)
    WHERE coalesce(date_added > score_date, true)
),
steps AS (
    SELECT
        band_pct, step.days,
        count(*) AS watched_count,
        count(*) FILTER (is_listed AND watched.days = step.days) AS listed_count
    FROM (SELECT DISTINCT band_pct, days FROM watched) AS step
    JOIN watched USING (band_pct)
    WHERE watched.days >= step.days
    GROUP BY band_pct, step.days
)
SELECT
    *,
    1 - product(1 - listed_count / watched_count) OVER (PARTITION BY band_pct ORDER BY days)
        AS listed_share
FROM steps
