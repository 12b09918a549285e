SELECT
    field['cveid'] AS cveid,
    field['vendorproject'] AS vendorproject,
    field['product'] AS product,
    field['vulnerabilityname'] AS vulnerabilityname,
    field['dateadded'] AS dateadded,
    field['shortdescription'] AS shortdescription,
    field['requiredaction'] AS requiredaction,
    field['duedate'] AS duedate,
    field['knownransomwarecampaignuse'] AS knownransomwarecampaignuse,
    field['forensictriage'] AS forensictriage,
    field['notes'] AS notes,
    field['cwes'] AS cwes,
    [
        name || '=' || field[lower(name)] FOR name IN header
        IF field[lower(name)] IS NOT NULL AND lower(name) NOT IN (
            'cveid', 'vendorproject', 'product', 'vulnerabilityname', 'dateadded',
            'shortdescription', 'requiredaction', 'duedate', 'knownransomwarecampaignuse',
            'forensictriage', 'notes', 'cwes'
        )
    ] AS rescued_fields,
    source_file,
    file_modified_at
FROM ${landed_records}
WHERE source = 'kev'
