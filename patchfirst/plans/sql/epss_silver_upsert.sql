WITH contenders AS (
    SELECT *, true AS is_stored FROM ${epss_judged_records}
    UNION ALL
    (WITH epss_raw AS ${epss_bronze_ingest} SELECT *, false FROM ${epss_judged_records})
)
SELECT
    cve_id, epss_score, epss_percentile, score_date, model_version, source_file, is_valid,
    CASE
        WHEN is_stored THEN 'unchanged'
        WHEN count(*) OVER (PARTITION BY cve_id) = 2 THEN 'updated'
        ELSE 'inserted'
    END AS action
FROM contenders
WHERE place = 1
QUALIFY row_number() OVER (
    PARTITION BY cve_id
    ORDER BY score_date DESC NULLS LAST, file_modified_at DESC, source_file DESC, is_stored DESC
) = 1
