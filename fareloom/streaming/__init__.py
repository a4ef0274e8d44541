"""Structured Streaming jobs that keep tables up to date as responses, legs and pages arrive."""
