SELECT
    cve_id, vendor_project, date_added,
    valid_from AS linked_at,
    version_no = 1 AS linked_from_start,
    if(version_no = 1, NULL, make_timestamp(epoch_us(valid_from))::DATE - date_added)::INT
        AS days_to_link,
    bool_or(is_current) OVER (PARTITION BY cve_id) AS still_linked
FROM ${kev_entry_history}
WHERE known_ransomware_use
QUALIFY version_no = min(version_no) OVER (PARTITION BY cve_id)
