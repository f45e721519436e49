"""Jobs that ingest captured API pages and assess their data quality."""
