-- The exposure of each vendor in a table named entries.
SELECT
    vendor_project,
    count(*) AS exploited_vuln_count,
    -- The mean in whole units of 1e-12, rounded half up to units of 1e-5.
    (
        (sum(round(epss_score * 1e12)::BIGINT) + 5000000 * count(epss_score))
        // (10000000 * nullif(count(epss_score), 0))
    ) / 1e5 AS avg_epss_score,
    max(epss_score) AS max_epss_score,
    sum(known_ransomware_use::INT)::BIGINT AS ransomware_vuln_count,
    count(*) FILTER (is_past_due) AS past_due_count,
    max(date_added) AS latest_date_added
FROM entries
GROUP BY vendor_project
