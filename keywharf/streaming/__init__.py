"""Structured Streaming jobs that incrementally update tables, reports and topics as new files arrive."""
