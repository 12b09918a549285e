WITH entries AS (
    SELECT vendor_project, date_trunc('month', date_added)::DATE AS month_added
    FROM ${kev_silver_refresh}
    WHERE vendor_project IS NOT NULL
),
months AS (
    SELECT DISTINCT
        vendor_project, month_added,
        count(*) OVER (PARTITION BY vendor_project, month_added) AS added_count,
        count(*) OVER (PARTITION BY vendor_project) / count(*) OVER ()
            * count(*) OVER (PARTITION BY month_added) AS expected_count
    FROM entries
)
SELECT *, 2 * (sqrt(added_count) - sqrt(expected_count)) AS deviation, deviation >= 2.5 AS is_burst
FROM months
