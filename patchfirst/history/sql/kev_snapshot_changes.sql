WITH entries AS (SELECT * FROM ${kev_snapshots} WHERE has_valid_id),
full_dumps AS (
    SELECT file_modified_at FROM entries
    GROUP BY file_modified_at
    QUALIFY 2 * count(*) >= max(count(*)) OVER ()
),
steps AS (
    SELECT
        file_modified_at AS snapshot_at,
        lag(file_modified_at) OVER (ORDER BY file_modified_at) AS previous_at
    FROM full_dumps
    QUALIFY previous_at IS NOT NULL
),
earlier AS (
    SELECT snapshot_at, cve_id, attributes AS a
    FROM steps JOIN entries ON file_modified_at = previous_at
),
later AS (
    SELECT snapshot_at, cve_id, attributes AS b
    FROM steps JOIN entries ON file_modified_at = snapshot_at
)
SELECT
    snapshot_at,
    cve_id,
    CASE WHEN a IS NULL THEN 'added' WHEN b IS NULL THEN 'removed' ELSE 'changed' END
        AS change_type,
    [
        name FOR name IN [
            if(a.cwes IS DISTINCT FROM b.cwes, 'cwes', NULL),
            if(a.date_added IS DISTINCT FROM b.date_added, 'date_added', NULL),
            if(a.due_date IS DISTINCT FROM b.due_date, 'due_date', NULL),
            if(a.forensic_triage_required IS DISTINCT FROM b.forensic_triage_required,
                'forensic_triage_required', NULL),
            if(a.known_ransomware_use IS DISTINCT FROM b.known_ransomware_use,
                'known_ransomware_use', NULL),
            if(a.notes IS DISTINCT FROM b.notes, 'notes', NULL),
            if(a.product IS DISTINCT FROM b.product, 'product', NULL),
            if(a.required_action IS DISTINCT FROM b.required_action, 'required_action', NULL),
            if(a.short_description IS DISTINCT FROM b.short_description, 'short_description', NULL),
            if(a.vendor_project IS DISTINCT FROM b.vendor_project, 'vendor_project', NULL),
            if(a.vulnerability_name IS DISTINCT FROM b.vulnerability_name,
                'vulnerability_name', NULL)
        ] IF name IS NOT NULL AND a IS NOT NULL AND b IS NOT NULL
    ] AS changed_fields
FROM earlier
FULL JOIN later USING (snapshot_at, cve_id)
WHERE a IS DISTINCT FROM b
