"""Structured Streaming jobs: keyed micro-batch upserts, inbox ingestion and mart refresh."""
