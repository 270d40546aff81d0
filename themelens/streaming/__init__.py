"""Streaming jobs: per-call theme counts, de-duplication, daily shares and a quote feed."""
