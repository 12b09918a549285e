WITH RECURSIVE links AS MATERIALIZED ${note_links},
entries AS MATERIALIZED ${kev_silver_refresh},
reach (cve_id, hops, origin) USING KEY (cve_id) AS (
    SELECT cve_id, 0, cve_id FROM entries WHERE known_ransomware_use
    UNION ALL
    SELECT b, min(hops) + 1, min(origin)
    FROM reach JOIN links ON a = cve_id
    WHERE b NOT IN (SELECT cve_id FROM recurring.reach)
    GROUP BY b
)
SELECT cve_id, hops, origin AS nearest_ransomware_cve
FROM entries
LEFT JOIN reach USING (cve_id)
