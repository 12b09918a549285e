SELECT cve_id, epss_score, epss_percentile, score_date, model_version, source_file
FROM ${epss_judged_records}
WHERE score_date IS NOT NULL
QUALIFY is_valid AND place = min(place) OVER (PARTITION BY cve_id, score_date)
