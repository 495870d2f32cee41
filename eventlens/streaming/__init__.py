"""Structured Streaming forms of the jobs, and their command-line runner."""
