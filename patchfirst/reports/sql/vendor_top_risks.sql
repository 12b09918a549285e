SELECT
    vendor_project,
    row_number() OVER (PARTITION BY vendor_project ORDER BY risk_rank)::INT AS vendor_rank,
    cve_id, risk_rank, product, epss_score, due_date, is_past_due,
    count(*) OVER (PARTITION BY vendor_project) AS vendor_entry_count
FROM ${kev_risk_ranked}
QUALIFY vendor_rank <= 3
