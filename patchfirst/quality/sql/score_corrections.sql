WITH deliveries AS (
    SELECT cve_id, score_date, file_modified_at, source_file, epss_score
    FROM ${epss_judged_records}
    WHERE has_valid_id AND score_date IS NOT NULL
    QUALIFY place = min(place) OVER (PARTITION BY cve_id, score_date, file_modified_at)
)
SELECT
    cve_id, score_date,
    first(source_file ORDER BY file_modified_at) AS first_file,
    first(epss_score ORDER BY file_modified_at) AS first_score,
    last(source_file ORDER BY file_modified_at) AS last_file,
    last(epss_score ORDER BY file_modified_at) AS last_score,
    coalesce(first_score BETWEEN 0.5 AND 1, false) <> coalesce(last_score BETWEEN 0.5 AND 1, false)
        AS changes_level
FROM deliveries
GROUP BY cve_id, score_date
HAVING first_score IS DISTINCT FROM last_score
