-- Every raw score record with its typed values and the rules that it breaks.
WITH typed AS (
    SELECT
        nullif(upper(trim(regexp_replace(cve, '[\x{2010}-\x{2015}\x{2212}]', '-', 'g'), ' ')), '')
            AS cve_id,
        try_cast(epss AS DOUBLE) AS epss_score,
        try_cast(percentile AS DOUBLE) AS epss_percentile,
        CASE WHEN score_date SIMILAR TO '\d{4}-\d\d-\d\d' THEN try_cast(score_date AS DATE) END
            AS score_date,
        model_version,
        source_file,
        file_modified_at,
        ingested_at,
        cve AS raw_id,
        -- The prefix makes null the lowest value when lists are compared.
        [coalesce('+' || field, '') FOR field IN [epss, percentile]] AS raw_values
    FROM epss_raw
),
judged AS (
    SELECT
        *,
        coalesce(cve_id SIMILAR TO 'CVE-\d{4}-\d{4,}', false) AS has_valid_id,
        coalesce(epss_score BETWEEN 0 AND 1, false) AS has_valid_score
    FROM typed
)
SELECT
    *,
    has_valid_id AND has_valid_score AS is_valid,
    if(has_valid_id, [], ['valid_cve_id'])
        || if(has_valid_score, [], ['epss_between_0_and_1']) AS failed_rules,
    if(epss_percentile NOT BETWEEN 0 AND 1, ['percentile_between_0_and_1'], [])
        || if(score_date IS NULL, ['score_date_not_null'], []) AS warnings,
    row_number() OVER (
        PARTITION BY cve_id
        ORDER BY
            score_date DESC NULLS LAST, file_modified_at DESC, source_file DESC, raw_values DESC,
            model_version DESC NULLS LAST, ingested_at DESC
    ) AS place
FROM judged
