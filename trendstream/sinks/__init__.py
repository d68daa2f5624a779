"""Sinks that write result tables atomically and idempotently."""
