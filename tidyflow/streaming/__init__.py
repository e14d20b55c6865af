"""Structured Streaming versions of the employee job."""
