"""Structured Streaming versions of the staging, gate and mart jobs."""
