WITH RECURSIVE links AS MATERIALIZED ${note_links},
ranking AS MATERIALIZED ${kev_risk_ranked},
reach AS (
    SELECT cve_id, cve_id AS start FROM ranking
    UNION
    SELECT b, start FROM reach JOIN links ON a = cve_id WHERE start < b
)
SELECT
    cve_id,
    group_id,
    count(*) OVER (PARTITION BY group_id) AS group_size,
    (SELECT count(*) FROM links WHERE a = cve_id) AS link_count,
    min(risk_rank) OVER (PARTITION BY group_id) AS group_best_rank
FROM (SELECT cve_id, min(start) AS group_id FROM reach GROUP BY cve_id)
JOIN ranking USING (cve_id)
