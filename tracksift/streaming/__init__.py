"""Structured Streaming jobs over log lines as files arrive."""
