WITH marked AS (
    SELECT cve_id, epss_score, cve_id IN (SELECT cve_id FROM ${kev_silver_refresh}) AS is_listed
    FROM ${epss_silver_refresh}
)
SELECT
    row_number() OVER by_score AS score_rank,
    *,
    count(*) FILTER (is_listed) OVER by_score AS listed_so_far
FROM marked
WINDOW by_score AS (ORDER BY epss_score DESC, cve_id)
