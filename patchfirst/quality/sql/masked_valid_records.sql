WITH records AS ${judged_records}
SELECT
    source,
    cve_id,
    bad.source_file AS bad_source_file,
    count(*) OVER id AS good_record_count,
    good.source_file AS good_source_file,
    coalesce(good.date_added, good.score_date) AS good_date,
    good.epss_score AS good_score
FROM records AS bad
JOIN records AS good USING (source, cve_id)
WHERE bad.place = 1 AND NOT bad.is_valid AND good.is_valid
WINDOW id AS (PARTITION BY source, cve_id)
QUALIFY good.place = min(good.place) OVER id
