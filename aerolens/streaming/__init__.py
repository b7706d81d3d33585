"""Structured Streaming jobs: continuous hourly ingest and the alert monitor."""
