SELECT
    cve_id, epss_score, epss_percentile, score_date, model_version,
    source_file, file_modified_at, ingested_at, failed_rules,
    TIMESTAMPTZ '2026-02-05 13:00:00+00' AS quarantined_at
FROM ${epss_judged_records}
WHERE place = 1 AND NOT is_valid
