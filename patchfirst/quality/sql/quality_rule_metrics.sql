SELECT
    source, rule, severity,
    count(*) FILTER (NOT list_contains(failed_rules, rule)) AS passed,
    count(*) FILTER (list_contains(failed_rules, rule)) AS failed
FROM ${feed_rules}
LEFT JOIN ${quality_flags} USING (source)
GROUP BY source, rule, severity
