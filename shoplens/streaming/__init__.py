"""Structured Streaming versions of the jobs: windowed counts and event-time patterns."""
