SELECT
    source, source_file,
    field[if(source = 'kev', 'cveid', 'cve')] AS raw_id,
    column_name,
    field[lower(column_name)] AS column_value
FROM (SELECT *, unnest(header) AS column_name FROM ${landed_records})
WHERE column_value IS NOT NULL AND NOT if(
    source = 'kev',
    lower(column_name) IN (
        'cveid', 'vendorproject', 'product', 'vulnerabilityname', 'dateadded',
        'shortdescription', 'requiredaction', 'duedate', 'knownransomwarecampaignuse',
        'forensictriage', 'notes', 'cwes'
    ),
    lower(column_name) IN ('cve', 'epss', 'percentile')
)
