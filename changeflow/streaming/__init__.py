"""Structured Streaming forms of the jobs: keyed state, restartable, exactly-once output."""
