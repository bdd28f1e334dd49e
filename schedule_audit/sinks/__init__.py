"""Idempotent sinks that can be rewritten without leaving duplicate or stale rows."""
