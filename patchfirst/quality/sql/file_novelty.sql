WITH statements AS (
    SELECT source, source_file, cve_id, raw_values, min(file_modified_at) AS stated_at
    FROM ${judged_records}
    GROUP BY source, source_file, cve_id, raw_values
),
marked AS (
    SELECT
        source, source_file,
        row_number() OVER (
            PARTITION BY source, cve_id, raw_values ORDER BY stated_at, source_file
        ) = 1 AS is_new
    FROM statements
)
SELECT
    source, source_file,
    count(*) AS distinct_count,
    count(*) FILTER (is_new) AS new_count,
    new_count / distinct_count AS new_share
FROM marked
GROUP BY source, source_file
