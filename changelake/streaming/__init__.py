"""Structured Streaming jobs. Each is restartable and idempotent under batch replay."""
