"""Structured Streaming jobs over the review feed and the page archive.

Each job takes a streaming DataFrame and a target directory, and returns a :class:`Stream` that can run once or
continuously. The checkpoint is stored in the target directory, so a restart resumes without data loss or duplicates.

No job sets a watermark: reviews can arrive or be redelivered arbitrarily late and must still be counted
exactly once.
"""

from wishlens.streaming.sinks import Stream

__all__ = ["Stream"]
