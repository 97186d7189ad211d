"""Incremental (Structured Streaming) forms of the ticket and punch jobs."""
