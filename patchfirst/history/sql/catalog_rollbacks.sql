WITH versions AS (
    SELECT
        cve_id, version_no, valid_from,
        struct_pack(*COLUMNS(* EXCLUDE (cve_id, version_no, valid_from, valid_to, is_current)))
            AS attributes
    FROM ${kev_entry_history}
),
changes AS (
    SELECT
        valid_from,
        EXISTS (
            FROM versions AS earlier
            WHERE earlier.cve_id = later.cve_id
                AND earlier.version_no < later.version_no
                AND earlier.attributes IS NOT DISTINCT FROM later.attributes
        ) AS is_rollback
    FROM versions AS later
    WHERE version_no > 1
)
SELECT
    valid_from AS snapshot_at,
    count(*) AS changed_count,
    count(*) FILTER (is_rollback) AS rollback_count,
    rollback_count / changed_count AS rollback_share
FROM changes
GROUP BY valid_from
