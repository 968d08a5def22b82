"""Structured Streaming jobs that incrementally update tables, models and predictions."""
