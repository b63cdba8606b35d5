"""Structured Streaming jobs over landed swap and log files."""
