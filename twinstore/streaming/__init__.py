"""Structured Streaming versions of the copy, sync, de-duplication and import jobs."""

__all__ = [
]
