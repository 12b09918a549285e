SELECT
    cwe,
    count(*) AS entry_count,
    count(DISTINCT vendor_project) AS vendor_count,
    count(*) FILTER (known_ransomware_use) AS ransomware_count,
    avg(epss_score) AS avg_epss_score,
    arg_min(cve_id, risk_rank) AS top_cve_id
FROM ${kev_risk_ranked}
LEFT JOIN ${entry_weaknesses} USING (cve_id)
GROUP BY cwe
