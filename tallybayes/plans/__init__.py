"""Batch jobs: compositions of sources, operators and sinks that read tables and save results."""
