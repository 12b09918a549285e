SELECT cve_id, epss_score, epss_percentile, score_date, model_version, source_file, is_valid
FROM ${epss_judged_records}
WHERE place = 1
