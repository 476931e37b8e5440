"""Structured Streaming jobs: landing broker messages and cleaning telemetry continuously."""
