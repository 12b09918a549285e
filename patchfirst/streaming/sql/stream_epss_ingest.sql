SELECT
    field['cve'] AS cve, field['epss'] AS epss, field['percentile'] AS percentile,
    model_version, score_date, source_file, file_modified_at
FROM ${landed_records}
LEFT JOIN ${epss_file_preambles} USING (source_file)
WHERE source = 'epss'
