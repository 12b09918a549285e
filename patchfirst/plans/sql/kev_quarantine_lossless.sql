SELECT * EXCLUDE (raw_id, raw_values, has_valid_id, is_valid, warnings, place)
FROM ${kev_judged_records}
WHERE (place = 1 AND NOT is_valid) OR cve_id IS NULL
