"""Structured Streaming jobs (``jobs``) and their idempotent, compacted per-batch result tables (``versioned``)."""
