WITH RECURSIVE names AS MATERIALIZED (
    SELECT
        vendor_project,
        count(*) AS entry_count,
        regexp_replace(lower(vendor_project), '[^\p{L}\p{Nd}]', '', 'g') AS form
    FROM ${kev_silver_refresh}
    WHERE vendor_project IS NOT NULL
    GROUP BY vendor_project
),
-- The built-in edit distance counts bytes, so edits are spelled out in code points.
shortened AS (
    SELECT *, [form[:i - 1] || form[i + 1:] FOR i IN generate_series(1, length(form))] AS without
    FROM names
),
links AS MATERIALIZED (
    SELECT x.vendor_project AS a, y.vendor_project AS b
    FROM shortened AS x
    JOIN shortened AS y ON length(x.form) BETWEEN length(y.form) - 1 AND length(y.form) + 1
    WHERE (x.form = y.form AND x.form <> '') OR (
        least(length(x.form), length(y.form)) >= 6 AND (
            list_contains(x.without, y.form)
            OR list_contains(y.without, x.form)
            OR list_bool_or([pair[1] = pair[2] FOR pair IN list_zip(x.without, y.without)])
        )
    )
),
reach AS (
    SELECT vendor_project AS start, vendor_project AS other FROM names
    UNION
    SELECT start, b FROM reach JOIN links ON a = other
)
SELECT
    start AS vendor_project,
    max(entry_count) FILTER (other = start) AS entry_count,
    first(other ORDER BY names.entry_count DESC, other) AS canonical_vendor,
    sum(names.entry_count)::BIGINT AS group_entry_count
FROM reach
JOIN names ON names.vendor_project = other
GROUP BY start
