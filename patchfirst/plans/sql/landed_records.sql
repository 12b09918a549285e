-- Every landed record with its file's header, and its fields by lower-cased name.
SELECT
    record.source, source_file, record.file_modified_at, record.fields, head.fields AS header,
    map(
        [lower(name) FOR name IN head.fields],
        [nullif(record.fields[i], '') FOR i IN generate_series(1, len(head.fields))]
    ) AS field
FROM ${landed_rows} AS record
JOIN ${landed_rows} AS head USING (source_file)
WHERE record.row_no > 1 AND head.row_no = 1
