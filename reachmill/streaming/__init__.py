"""Incremental versions of the daily batch jobs, built on Structured Streaming."""
