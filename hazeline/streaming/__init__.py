"""Structured Streaming jobs: cleaning, hourly means, landing and polling."""
