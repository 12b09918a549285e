SELECT * FROM (
    VALUES
        ('kev', 'valid_cve_id', 'drop'),
        ('kev', 'date_added_not_null', 'drop'),
        ('kev', 'vendor_not_null', 'warn'),
        ('kev', 'due_date_after_added', 'warn'),
        ('epss', 'valid_cve_id', 'drop'),
        ('epss', 'epss_between_0_and_1', 'drop'),
        ('epss', 'percentile_between_0_and_1', 'warn'),
        ('epss', 'score_date_not_null', 'warn')
) AS rules (source, rule, severity)
