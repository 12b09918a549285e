WITH points AS ${epss_score_history},
listed AS (
    SELECT rank_date, cve_id, vendor_project, date_added
    FROM ${kev_silver_refresh}
    JOIN (SELECT DISTINCT score_date AS rank_date FROM points) ON date_added <= rank_date
),
ranked AS (
    SELECT
        rank_date, listed.cve_id, vendor_project, epss_score, score_date AS epss_score_date,
        row_number() OVER (
            PARTITION BY rank_date
            ORDER BY epss_score DESC NULLS LAST, date_added DESC, listed.cve_id
        )::INT AS risk_rank
    FROM listed
    ASOF LEFT JOIN points ON listed.cve_id = points.cve_id AND rank_date >= score_date
)
SELECT *, lag(risk_rank) OVER (PARTITION BY cve_id ORDER BY rank_date) AS previous_rank
FROM ranked
