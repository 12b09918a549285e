WITH fixes AS (
    SELECT
        *,
        [
            nullif(upper(trim(regexp_replace(id, '[‐-―−]', '-', 'g'), ' ')), '')
            FOR id IN [cveid, new_cveid]
        ] AS ids
    FROM kev_fixes
),
attempts AS (
    SELECT
        rejected.cve_id AS old_cve_id,
        fix_id,
        if(new_cveid IS NULL, rejected.cve_id, ids[2]) AS cve_id,
        CASE
            WHEN new_dateadded IS NULL THEN date_added
            WHEN new_dateadded SIMILAR TO '\d{4}-\d\d-\d\d' THEN try_cast(new_dateadded AS DATE)
        END AS date_added
    FROM ${kev_quarantine} AS rejected
    LEFT JOIN fixes ON ids[1] = rejected.cve_id
    QUALIFY row_number() OVER (
        PARTITION BY rejected.cve_id ORDER BY submitted_at DESC, fix_id DESC
    ) = 1
)
SELECT
    *,
    CASE
        WHEN fix_id IS NULL THEN 'no_fix'
        WHEN date_added IS NULL OR NOT coalesce(cve_id SIMILAR TO 'CVE-\d{4}-\d{4,}', false)
            THEN 'still_invalid'
        WHEN cve_id IN (SELECT cve_id FROM ${kev_silver_refresh}) THEN 'duplicate'
        WHEN fix_id < max(fix_id) FILTER (date_added IS NOT NULL) OVER (PARTITION BY cve_id)
            THEN 'duplicate'
        ELSE 'restored'
    END AS outcome
FROM attempts
