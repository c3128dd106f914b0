-- Configured symbols with ingest enabled, compared exactly.
SELECT DISTINCT symbol FROM tracked_pairs WHERE enabled
