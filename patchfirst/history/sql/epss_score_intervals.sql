WITH numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY cve_id ORDER BY score_date)
            - row_number() OVER (PARTITION BY cve_id, epss_score, model_version ORDER BY score_date)
            AS run
    FROM ${epss_score_history}
)
SELECT
    cve_id,
    min(score_date) AS valid_from,
    lead(min(score_date)) OVER (PARTITION BY cve_id ORDER BY min(score_date)) AS valid_to,
    max(score_date) AS last_seen,
    epss_score,
    model_version,
    count(*) AS point_count
FROM numbered
GROUP BY cve_id, epss_score, model_version, run
