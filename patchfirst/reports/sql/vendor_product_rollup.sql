SELECT
    CASE grouping(vendor_project, product)
        WHEN 0 THEN 'product' WHEN 1 THEN 'vendor' ELSE 'total'
    END
        AS grain,
    vendor_project,
    product,
    count(*) AS entry_count,
    count(epss_score) AS scored_count,
    count(*) FILTER (known_ransomware_use) AS ransomware_count,
    count(*) FILTER (is_past_due) AS past_due_count,
    avg(epss_score) AS avg_epss_score,
    max(epss_score) AS max_epss_score
FROM ${kev_risk_ranked}
GROUP BY ROLLUP (vendor_project, product)
HAVING count(*) > 0
