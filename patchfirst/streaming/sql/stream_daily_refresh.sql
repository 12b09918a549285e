SELECT * FROM ${daily_refresh}
