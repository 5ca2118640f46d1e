"""Structured Streaming jobs that keep ratings, reports and predictions current."""
