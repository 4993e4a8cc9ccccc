"""Structured Streaming jobs that keep the typed tables and totals current as files land."""
