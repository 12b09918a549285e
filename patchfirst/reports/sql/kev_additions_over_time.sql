SELECT
    to_timestamp(epoch(make_date(year(date_added), month(date_added), 1))) AS month_added,
    count(*) AS cves_added,
    count(*) FILTER (known_ransomware_use) AS ransomware_cves_added
FROM ${kev_silver_refresh}
GROUP BY month_added
ORDER BY month_added
