SELECT
    rank_date,
    count(*) AS entry_count,
    count(*) - count(previous_rank) AS new_count,
    count(*) FILTER (risk_rank <> previous_rank) AS moved_count,
    avg(abs(risk_rank - previous_rank)) AS mean_move,
    count(*) FILTER (risk_rank <= 100 AND coalesce(previous_rank > 100, true)) AS head_arrivals
FROM ${daily_rank_history}
GROUP BY rank_date
