SELECT * EXCLUDE (avg_epss_score, max_epss_score, latest_date_added), avg_epss_score, max_epss_score
FROM ${vendor_summary}
QUALIFY row_number() OVER (ORDER BY exploited_vuln_count DESC, vendor_project NULLS LAST) <= 25
