WITH all_records AS (SELECT * FROM epss_raw UNION ALL BY NAME SELECT * FROM ${epss_bronze_ingest}),
later AS (WITH epss_raw AS (SELECT * FROM all_records) SELECT * FROM ${epss_score_history})
SELECT
    score_date,
    count(earlier.epss_score) AS points_before,
    count(later.epss_score) AS points_after,
    count(*) FILTER (earlier.epss_score IS NULL) AS inserted,
    count(*) FILTER (later.epss_score IS NULL) AS removed,
    count(*) FILTER (earlier.epss_score <> later.epss_score) AS rescored
FROM ${epss_score_history} AS earlier
FULL JOIN later USING (cve_id, score_date)
GROUP BY score_date
