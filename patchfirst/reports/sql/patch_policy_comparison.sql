WITH places AS (
    SELECT
        epss_score, known_ransomware_use, due_date,
        count(*) OVER () AS entries,
        risk_rank::BIGINT AS highest_score,
        row_number() OVER (ORDER BY due_date NULLS LAST, risk_rank) AS earliest_deadline,
        row_number() OVER (ORDER BY date_added, risk_rank) AS oldest_listing,
        row_number() OVER (ORDER BY known_ransomware_use IS NOT TRUE, risk_rank) AS ransomware_first
    FROM ${kev_risk_ranked}
),
waits AS (
    SELECT *, (place - 1) * 30 // entries AS wait
    FROM (
        UNPIVOT places
        ON highest_score, earliest_deadline, oldest_listing, ransomware_first
        INTO NAME policy VALUE place
    )
)
SELECT
    policy,
    count(*) AS entry_count,
    sum(epss_score * wait) AS exposure,
    avg(wait) FILTER (epss_score >= 0.5) AS high_score_wait,
    avg(wait) FILTER (known_ransomware_use) AS ransomware_wait,
    count(*) FILTER (due_date >= DATE '2026-02-05' AND due_date < DATE '2026-02-05' + wait::INT)
        AS missed_deadlines
FROM waits
GROUP BY policy
