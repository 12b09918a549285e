SELECT
    risk_rank, cve_id, vendor_project, product, vulnerability_name,
    round(epss_score::DECIMAL(18, 12), 4)::DOUBLE AS epss_score,
    coalesce(round(try_cast(epss_percentile AS DECIMAL(18, 12)), 4)::DOUBLE, epss_percentile)
        AS epss_percentile,
    known_ransomware_use, date_added, due_date, days_since_added, is_past_due
FROM ${kev_risk_ranked}
WHERE risk_rank <= 20
ORDER BY risk_rank
