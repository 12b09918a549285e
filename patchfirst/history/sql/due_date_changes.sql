SELECT
    cve_id,
    valid_from AS changed_at,
    vendor_project,
    lag(due_date) OVER (PARTITION BY cve_id ORDER BY version_no) AS old_due_date,
    due_date AS new_due_date,
    (due_date - old_due_date)::INT AS shift_days,
    old_due_date < make_timestamp(epoch_us(valid_from))::DATE AS was_past_due
FROM ${kev_entry_history}
WHERE due_date IS NOT NULL
QUALIFY old_due_date <> due_date
