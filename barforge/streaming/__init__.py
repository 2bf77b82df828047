"""Structured Streaming jobs: response ingest, progress high-water marks, run heartbeat, live tick bars."""
