-- The header (row 1) and records of every file that the refresh reads, split into fields.
WITH lines AS (
    SELECT
        *,
        split_part(source_file, '/', 1) AS source,
        coalesce(sum(length(line_text) - length(replace(line_text, '"', ''))) OVER (
            PARTITION BY source_file ORDER BY line_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) % 2 = 1 AND starts_with(source_file, 'kev/'), false) AS continues_field
    FROM landing_lines
    JOIN landing_files USING (source_file)
    WHERE source_file SIMILAR TO 'kev/[^./_][^/]*\.csv|epss/[^./_][^/]*\.csv[^/]*'
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (NOT continues_field) OVER (PARTITION BY source_file ORDER BY line_no)
            AS row_no
    FROM lines
    WHERE if(source = 'kev', continues_field OR line_text <> '', line_text NOT SIMILAR TO '#.*|\s*')
),
split AS (
    SELECT
        source, source_file, file_modified_at, row_no,
        regexp_extract_all(
            string_agg(line_text, chr(10) ORDER BY line_no) || ',', '("(?:[^"]|"")*"|[^,]*),', 1
        ) AS cells
    FROM numbered
    GROUP BY source, source_file, file_modified_at, row_no
)
SELECT
    * EXCLUDE (cells),
    [if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell) FOR cell IN cells] AS fields
FROM split
