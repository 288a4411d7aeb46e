"""Structured Streaming jobs over spool folders."""
