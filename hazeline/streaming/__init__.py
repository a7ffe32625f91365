"""Structured Streaming jobs.

``follow_*`` starts a job on a landing directory, either on its trigger interval or once.
``stream_*`` backfills a whole stored table or log through the same job and returns the result.
"""
