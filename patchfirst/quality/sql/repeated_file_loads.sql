WITH records AS (
    SELECT
        source, source_file, ingested_at,
        min(ingested_at) OVER (PARTITION BY source, source_file) AS first_loaded_at
    FROM ${judged_records}
)
SELECT
    source, source_file,
    count(DISTINCT ingested_at) AS load_count,
    first_loaded_at,
    max(ingested_at) AS last_loaded_at,
    count(*) AS record_count,
    count(*) FILTER (ingested_at > first_loaded_at) AS surplus_count
FROM records
GROUP BY source, source_file, first_loaded_at
HAVING load_count > 1
