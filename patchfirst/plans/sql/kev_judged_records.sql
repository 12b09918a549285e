-- Every raw catalog record with its typed values and the rules that it breaks.
WITH typed AS (
    SELECT
        nullif(upper(trim(regexp_replace(cveid, '[\x{2010}-\x{2015}\x{2212}]', '-', 'g'), ' ')), '')
            AS cve_id,
        nullif(trim(vendorproject, ' '), '') AS vendor_project,
        nullif(trim(product, ' '), '') AS product,
        nullif(trim(vulnerabilityname, ' '), '') AS vulnerability_name,
        CASE WHEN dateadded SIMILAR TO '\d{4}-\d\d-\d\d' THEN try_cast(dateadded AS DATE) END
            AS date_added,
        nullif(trim(shortdescription, ' '), '') AS short_description,
        nullif(trim(requiredaction, ' '), '') AS required_action,
        CASE WHEN duedate SIMILAR TO '\d{4}-\d\d-\d\d' THEN try_cast(duedate AS DATE) END
            AS due_date,
        lower(trim(knownransomwarecampaignuse, ' ')) = 'known' AS known_ransomware_use,
        lower(trim(forensictriage, ' ')) = 'yes' AS forensic_triage_required,
        nullif(trim(notes, ' '), '') AS notes,
        [
            item FOR item IN regexp_split_to_array(coalesce(cwes, ''), '[\s\v]*,[\s\v]*')
            IF item <> ''
        ] AS cwes,
        source_file,
        file_modified_at,
        ingested_at,
        cveid AS raw_id,
        -- The prefix makes null the lowest value when lists are compared.
        [
            coalesce('+' || field, '') FOR field IN [
                vendorproject, kev_raw.product, vulnerabilityname, dateadded, shortdescription,
                requiredaction, duedate, knownransomwarecampaignuse, forensictriage, kev_raw.notes,
                kev_raw.cwes
            ]
        ] AS raw_values
    FROM kev_raw
),
judged AS (
    SELECT *, coalesce(cve_id SIMILAR TO 'CVE-\d{4}-\d{4,}', false) AS has_valid_id FROM typed
)
SELECT
    *,
    has_valid_id AND date_added IS NOT NULL AS is_valid,
    if(has_valid_id, [], ['valid_cve_id'])
        || if(date_added IS NULL, ['date_added_not_null'], []) AS failed_rules,
    if(vendor_project IS NULL, ['vendor_not_null'], [])
        || if(due_date < date_added, ['due_date_after_added'], []) AS warnings,
    row_number() OVER (
        PARTITION BY cve_id
        ORDER BY file_modified_at DESC, ingested_at DESC, source_file DESC, raw_values DESC
    ) AS place
FROM judged
