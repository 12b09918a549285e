SELECT
    count(*) AS total_kev_cves,
    if(count(*) > 0, count(*) FILTER (known_ransomware_use), NULL) AS ransomware_cves,
    if(count(*) > 0, count(*) FILTER (is_past_due), NULL) AS past_due_cves,
    if(count(*) > 0, count(*) FILTER (epss_score >= 0.5), NULL) AS high_epss_cves,
    max(epss_score_date) AS epss_as_of
FROM ${kev_risk_ranked}
