"""Structured Streaming jobs that incrementally update tables, no matter how late the data arrives."""
