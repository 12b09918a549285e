SELECT source, cve_id, source_file, failed_rules || warnings AS failed_rules, is_valid
FROM ${judged_records}
WHERE place = 1
