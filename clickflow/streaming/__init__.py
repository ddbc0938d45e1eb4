"""Structured Streaming versions of the load, the login feed and the
traffic monitors."""

__all__ = [
]
