"""Structured Streaming jobs over the audit log and over landing folders."""
