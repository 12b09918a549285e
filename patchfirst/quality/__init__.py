"""Data quality audits for landed files, raw records and the EPSS feed."""
