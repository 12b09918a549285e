SELECT
    * EXCLUDE (raw_id, raw_values, has_valid_id, is_valid, warnings, place),
    TIMESTAMPTZ '2026-02-05 13:00:00+00' AS quarantined_at
FROM ${kev_judged_records}
WHERE place = 1 AND NOT is_valid
