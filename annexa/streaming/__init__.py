"""Structured Streaming jobs: manifest, CSV ingest, tidy merge and quality report as data lands."""
