"""Structured Streaming jobs that incrementally update tables from incoming requests and log records."""
