WITH counts AS (
    SELECT source_file, count(*) - 1 AS records FROM ${landed_rows} GROUP BY source_file
)
SELECT
    source_file,
    file_modified_at,
    nullif(regexp_extract(source_file, '^(kev|epss)/', 1), '') AS source,
    CASE
        WHEN source_file NOT SIMILAR TO 'kev/[^./_][^/]*\.csv|epss/[^./_][^/]*\.csv[^/]*'
            THEN 'ignored'
        WHEN records > 0 THEN 'loaded'
        ELSE 'empty'
    END AS status,
    if(status = 'ignored', NULL, coalesce(records, 0)) AS record_count
FROM landing_files
LEFT JOIN counts USING (source_file)
