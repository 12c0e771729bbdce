"""Structured Streaming forms of the jobs, and the sinks they write to."""
