WITH points AS ${epss_score_history},
days AS (
    SELECT
        score_date,
        lag(score_date) OVER by_day AS previous_date,
        count(*) AS point_count,
        lag(count(*)) OVER by_day AS previous_count,
        avg(epss_score) AS mean_score,
        lag(avg(epss_score)) OVER by_day AS previous_mean_score
    FROM points
    GROUP BY score_date
    WINDOW by_day AS (ORDER BY score_date)
),
gaps AS (
    SELECT
        days.*,
        sum(if(points.score_date = days.score_date, previous_count, -point_count))
            OVER (PARTITION BY days.score_date ORDER BY epss_score) AS gap
    FROM days
    JOIN points ON points.score_date BETWEEN previous_date AND days.score_date
)
SELECT
    score_date, previous_date, point_count, previous_count,
    max(abs(gap) / (point_count * previous_count)) AS ks_distance,
    mean_score, previous_mean_score
FROM gaps
GROUP BY ALL
