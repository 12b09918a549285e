SELECT
    source_file,
    count(*) FILTER (is_valid) AS accepted_count,
    count(*) FILTER (NOT is_valid) AS rejected_count,
    count(*) FILTER (NOT has_valid_id) AS bad_id_count,
    count(*) FILTER (NOT has_valid_score) AS bad_score_count
FROM ${epss_judged_records}
GROUP BY source_file
