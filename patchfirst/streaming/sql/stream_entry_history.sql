SELECT * FROM ${kev_entry_history}
