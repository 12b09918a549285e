-- Both directions of every link between entries.
WITH entries AS ${kev_silver_refresh},
mentions AS (
    SELECT cve_id AS a, upper(unnest(regexp_extract_all(notes, '(?i)CVE-\d{4}-\d{4,}'))) AS b
    FROM entries
),
links AS (SELECT * FROM mentions WHERE a <> b AND b IN (SELECT cve_id FROM entries))
SELECT a, b FROM links UNION SELECT b, a FROM links
