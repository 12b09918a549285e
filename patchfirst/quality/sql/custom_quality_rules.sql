SELECT
    cve_id,
    if(due_date - date_added <= 30, [], ['due_within_30_days'])
        || if(epss_score_date >= date_added, [], ['scored_since_added'])
        || if(NOT known_ransomware_use OR epss_score >= 0.1, [], ['ransomware_scores_high'])
        AS failed_rules,
    len(failed_rules) = 0 AS passes
FROM ${kev_risk_ranked}
