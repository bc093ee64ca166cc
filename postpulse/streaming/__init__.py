"""Structured Streaming jobs: engagement windows, ingest, replay,
refreshed reconciliation and archive backfill."""
