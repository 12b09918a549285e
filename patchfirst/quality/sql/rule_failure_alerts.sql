WITH files AS (
    SELECT
        source, source_file, rule, severity,
        count(*) AS record_count,
        count(*) FILTER (list_contains(failed_rules || warnings, rule)) AS failed
    FROM ${judged_records}
    JOIN ${feed_rules} USING (source)
    GROUP BY source, source_file, rule, severity
)
SELECT
    *,
    failed / record_count AS failure_rate,
    (sum(failed) OVER feed - failed) / nullif(sum(record_count) OVER feed - record_count, 0)
        AS other_files_rate
FROM files
WINDOW feed AS (PARTITION BY source, rule)
QUALIFY failed * 20 > record_count
