"""End-to-end batch jobs: report ingest, layer refresh, full rebuild from raw files."""
