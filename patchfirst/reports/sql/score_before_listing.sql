WITH points AS ${epss_score_history}
SELECT
    entry.cve_id,
    date_added,
    earlier.score_date AS before_date,
    earlier.epss_score AS before_score,
    later.score_date AS after_date,
    later.epss_score AS after_score,
    (
        SELECT max(date_added - score_date)::INT FROM points
        WHERE points.cve_id = entry.cve_id AND score_date < date_added AND epss_score >= 0.5
    ) AS warning_days
FROM ${kev_silver_refresh} AS entry
ASOF LEFT JOIN points AS earlier
    ON entry.cve_id = earlier.cve_id AND date_added > earlier.score_date
ASOF LEFT JOIN points AS later ON entry.cve_id = later.cve_id AND date_added <= later.score_date
