SELECT
    source_file,
    line_text AS header_line,
    nullif(regexp_extract(line_text, 'model_version:([^,]+)', 1), '') AS model_version,
    nullif(regexp_extract(line_text, 'score_date:(\d{4}-\d\d-\d\d)', 1), '') AS score_date
FROM landing_lines
SEMI JOIN landing_files USING (source_file)
WHERE source_file SIMILAR TO 'epss/[^./_][^/]*\.csv[^/]*' AND starts_with(line_text, '#')
QUALIFY row_number() OVER (
    PARTITION BY source_file ORDER BY score_date DESC NULLS LAST, line_text DESC
) = 1
