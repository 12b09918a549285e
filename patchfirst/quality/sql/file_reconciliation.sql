SELECT
    source, source_file,
    count(*) AS raw_rows,
    count(*) FILTER (place = 1 AND is_valid) AS valid_rows,
    count(*) FILTER (place = 1 AND NOT is_valid) AS quarantined_rows,
    count(*) FILTER (place > 1) AS superseded_rows
FROM ${judged_records}
GROUP BY source, source_file
