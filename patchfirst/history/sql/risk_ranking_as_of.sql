WITH early_kev AS (SELECT * FROM kev_raw WHERE ingested_at < TIMESTAMPTZ '2026-01-10 00:00:00+00'),
early_epss AS (SELECT * FROM epss_raw WHERE ingested_at < TIMESTAMPTZ '2026-01-10 00:00:00+00'),
past AS (
    WITH kev_raw AS (SELECT * FROM early_kev), epss_raw AS (SELECT * FROM early_epss)
    SELECT * FROM ${kev_risk_ranked}
)
SELECT
    cve_id,
    past.risk_rank AS past_rank,
    past.epss_score AS past_score,
    if(past_rank IS NULL, NULL, coalesce(past.due_date < DATE '2026-01-10', false)) AS was_past_due,
    today.risk_rank AS current_rank,
    today.epss_score AS current_score,
    past_rank - current_rank AS places_gained,
    if(past_rank IS NULL, 'entered', if(current_rank IS NULL, 'left', 'stayed'))
        AS status
FROM past
FULL JOIN ${kev_risk_ranked} AS today USING (cve_id)
