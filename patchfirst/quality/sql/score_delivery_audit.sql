WITH delivered AS (
    SELECT
        score_date,
        count(DISTINCT source_file) AS files,
        count(*) AS records,
        count(DISTINCT cve_id) AS ids,
        lag(count(DISTINCT cve_id)) OVER (ORDER BY score_date) AS previous_ids,
        (make_timestamp(epoch_us(min(ingested_at)))::DATE - score_date)::INT AS delay_days
    FROM ${epss_typed_records}
    WHERE score_date IS NOT NULL
    GROUP BY score_date
),
calendar AS (
    SELECT unnest(generate_series(min(score_date), max(score_date), INTERVAL 1 DAY))::DATE
        AS score_date
    FROM delivered
)
SELECT
    score_date,
    coalesce(files, 0) AS file_count,
    coalesce(records, 0) AS record_count,
    coalesce(ids, 0) AS cve_count,
    delay_days,
    CASE
        WHEN records IS NULL THEN 'missing'
        WHEN ids * 5 < previous_ids * 4 THEN 'short'
        WHEN delay_days > 1 THEN 'late'
        ELSE 'ok'
    END AS status
FROM calendar
LEFT JOIN delivered USING (score_date)
