WITH entries AS (SELECT * FROM ${kev_silver_refresh} WHERE due_date >= date_added),
calendar AS (
    SELECT unnest(generate_series(min(date_added), DATE '2026-02-05', INTERVAL 1 DAY))::DATE
        AS calendar_date
    FROM entries
)
SELECT
    calendar_date,
    count(*) FILTER (date_added = calendar_date) AS added_count,
    count(*) FILTER (due_date = calendar_date) AS due_count,
    count(*) FILTER (due_date >= calendar_date) AS open_count,
    count(*) FILTER (due_date < calendar_date) AS past_due_count
FROM calendar
JOIN entries ON date_added <= calendar_date
GROUP BY calendar_date
