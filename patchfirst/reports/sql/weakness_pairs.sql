WITH items AS (SELECT *, count(*) OVER (PARTITION BY cwe) AS entries FROM ${entry_weaknesses})
SELECT
    a.cwe AS cwe_a,
    b.cwe AS cwe_b,
    count(*) AS pair_count,
    a.entries AS count_a,
    b.entries AS count_b,
    count(*) * (SELECT count(DISTINCT cve_id) FROM items) / (a.entries * b.entries) AS lift
FROM items AS a
JOIN items AS b ON a.cve_id = b.cve_id AND a.cwe < b.cwe
GROUP BY a.cwe, b.cwe, a.entries, b.entries
