WITH records AS ${kev_judged_records},
earlier AS (
    SELECT cve_id, first(date_added ORDER BY place) AS earlier_date
    FROM records
    WHERE date_added IS NOT NULL
    GROUP BY cve_id
),
guessed AS (
    SELECT
        cve_id, has_valid_id, date_added, earlier_date,
        regexp_extract_all(translate(cve_id, '０１２３４５６７８９', '0123456789'), '\d+|[A-Z]+') AS parts,
        if(parts[1] = 'CVE', parts[2:], parts) AS numbers,
        CASE WHEN array_to_string(numbers, '-') SIMILAR TO '\d{4}-\d{4,}'
            THEN 'CVE-' || array_to_string(numbers, '-')
        END AS guessed_id,
        -- The fourth raw value is the added date, behind a one-character prefix.
        try_strptime(
            regexp_extract(raw_values[4], '(?s)^\+\s*([\d/-]+)(?:[T\s].*)?$', 1),
            ['%Y-%m-%d', '%m/%d/%Y']
        )::DATE AS reread,
        contains(raw_values[4], '/') AND day(reread) <= 12 AND day(reread) <> month(reread)
            AS is_ambiguous,
        CASE
            WHEN reread IS NOT NULL AND NOT is_ambiguous THEN 'reread'
            WHEN earlier_date IS NOT NULL THEN 'earlier_record'
            ELSE 'assumed_month_first'
        END AS basis
    FROM records
    LEFT JOIN earlier USING (cve_id)
    WHERE place = 1 AND NOT is_valid
)
SELECT
    cve_id AS cveid,
    if(has_valid_id, NULL, guessed_id) AS new_cveid,
    if(date_added IS NULL, if(basis = 'earlier_record', earlier_date, reread)::VARCHAR, NULL)
        AS new_dateadded,
    if(date_added IS NULL, basis, NULL) AS date_basis,
    count(*) OVER (PARTITION BY guessed_id) > 1
        OR guessed_id IN (SELECT cve_id FROM records WHERE place = 1 AND is_valid) AS collides
FROM guessed
WHERE guessed_id IS NOT NULL AND coalesce(date_added, reread, earlier_date) IS NOT NULL
