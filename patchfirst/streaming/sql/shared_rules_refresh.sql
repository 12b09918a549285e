WITH strict_snapshots AS (
    SELECT * FROM ${kev_snapshots}
    WHERE is_valid AND due_date BETWEEN date_added AND date_added + 365
),
entries AS (
    SELECT *, false AS is_past_due
    FROM strict_snapshots
    LEFT JOIN (
        SELECT cve_id, epss_score FROM ${epss_silver_refresh}
        WHERE coalesce(epss_percentile BETWEEN 0 AND 1, true)
    ) USING (cve_id)
    WHERE place = 1
),
history_rows AS (
    SELECT cve_id, 'version' AS kind FROM strict_snapshots
    QUALIFY attributes IS DISTINCT FROM
        lag(attributes) OVER (PARTITION BY cve_id ORDER BY file_modified_at)
    UNION ALL
    SELECT cve_id, 'point' FROM ${epss_score_history}
    WHERE coalesce(epss_percentile BETWEEN 0 AND 1, true)
),
counts AS (
    SELECT
        vendor_project AS vendor,
        count(*) FILTER (kind = 'version') AS version_count,
        count(*) FILTER (kind = 'point') AS point_count
    FROM entries
    LEFT JOIN history_rows USING (cve_id)
    GROUP BY vendor_project
)
SELECT
    vendor_project, exploited_vuln_count, avg_epss_score,
    exploited_vuln_count AS streamed_vuln_count, avg_epss_score AS streamed_avg_score,
    version_count, point_count
FROM ${vendor_exposure}
JOIN counts ON vendor IS NOT DISTINCT FROM vendor_project
