SELECT
    cve_id, epss_score, epss_percentile, score_date, model_version,
    source_file, file_modified_at, ingested_at
FROM ${epss_judged_records}
WHERE place = 1 AND is_valid
