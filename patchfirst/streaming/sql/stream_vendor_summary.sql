SELECT * FROM ${vendor_summary}
