SELECT *, TIMESTAMPTZ '2026-02-05 13:00:00+00' AS ingested_at
FROM ${stream_epss_ingest}
