SELECT * EXCLUDE (raw_id, raw_values, has_valid_id, is_valid, failed_rules, warnings, place)
FROM ${kev_judged_records}
WHERE place = 1 AND is_valid
