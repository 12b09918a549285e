WITH starts AS (
    SELECT * FROM ${kev_snapshots}
    WHERE is_valid
    QUALIFY attributes IS DISTINCT FROM
        lag(attributes) OVER (PARTITION BY cve_id ORDER BY file_modified_at)
)
SELECT
    cve_id,
    (row_number() OVER entry)::INT AS version_no,
    attributes.*,
    file_modified_at AS valid_from,
    lead(file_modified_at) OVER entry AS valid_to,
    lead(file_modified_at) OVER entry IS NULL AS is_current
FROM starts
WINDOW entry AS (PARTITION BY cve_id ORDER BY file_modified_at)
