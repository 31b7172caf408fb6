"""Structured Streaming jobs: incremental counts, message classification, dedupe and revisions."""
