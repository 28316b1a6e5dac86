"""Structured Streaming jobs: ticks, continuous report ingest, latest prices, arrivals."""
