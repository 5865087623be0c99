"""Structured Streaming jobs: ingestion, the speed layer, monitoring and log replay."""
