"""Structured Streaming jobs that keep the raw, hourly and daily tables current."""
