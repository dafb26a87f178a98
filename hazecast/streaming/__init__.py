"""Structured Streaming jobs that keep history, forecast, quarantine and run status current."""
