"""Continuous versions of the silver and monitoring jobs, built on Structured Streaming."""
