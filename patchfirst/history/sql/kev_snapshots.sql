-- The winning record of each id and file time, with its attributes as one value.
SELECT
    *,
    struct_pack(
        vendor_project, product, vulnerability_name, date_added, short_description,
        required_action, due_date, known_ransomware_use, forensic_triage_required, notes, cwes
    ) AS attributes
FROM ${kev_judged_records}
QUALIFY place = min(place) OVER (PARTITION BY cve_id, file_modified_at)
