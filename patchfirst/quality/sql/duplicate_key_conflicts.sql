SELECT
    source, source_file, cve_id,
    count(*) AS record_count,
    count(DISTINCT raw_values) AS variant_count
FROM ${judged_records}
WHERE cve_id IS NOT NULL
GROUP BY source, source_file, cve_id
HAVING variant_count > 1
