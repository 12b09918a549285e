WITH contenders AS (
    SELECT *, true AS is_stored FROM ${kev_judged_records}
    UNION ALL
    (WITH kev_raw AS ${kev_bronze_ingest} SELECT *, false FROM ${kev_judged_records})
)
SELECT
    cve_id, vendor_project, date_added, due_date, known_ransomware_use, source_file, is_valid,
    CASE
        WHEN is_stored THEN 'unchanged'
        WHEN count(*) OVER (PARTITION BY cve_id) = 2 THEN 'updated'
        ELSE 'inserted'
    END AS action
FROM contenders
WHERE place = 1
QUALIFY row_number() OVER (
    PARTITION BY cve_id
    ORDER BY file_modified_at DESC, ingested_at DESC, source_file DESC, is_stored DESC
) = 1
