"""Structured Streaming jobs that keep panel tables up to date as files arrive."""
