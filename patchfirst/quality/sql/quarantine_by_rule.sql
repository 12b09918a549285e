SELECT source, rule, failed AS rows_quarantined
FROM ${quality_rule_metrics}
WHERE severity = 'drop' AND failed > 0
