"""Structured Streaming jobs over landing folders: append-only bronze ingest and
a latest-version merge with live season standings."""
