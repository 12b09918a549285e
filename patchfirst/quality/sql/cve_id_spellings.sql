SELECT source, raw_id, cve_id, has_valid_id AS is_valid, count(*) AS record_count
FROM ${judged_records}
GROUP BY source, raw_id, cve_id, has_valid_id
