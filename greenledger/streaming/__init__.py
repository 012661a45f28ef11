"""Structured Streaming jobs that incrementally update tables as raw files arrive."""
