"""Structured Streaming jobs: travel facts, hub activity and visit deduplication as files arrive."""
