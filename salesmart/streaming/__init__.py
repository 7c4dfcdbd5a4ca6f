"""Structured Streaming jobs that keep staging, the star and live figures current."""
