-- One row per trusted entry and distinct weakness.
SELECT DISTINCT cve_id, regexp_replace(item, '^[\s\v]+|[\s\v]+$', '', 'g') AS cwe
FROM (SELECT cve_id, unnest(cwes) AS item FROM ${kev_silver_refresh})
WHERE cwe <> ''
