"""Incremental file-stream ingestion of the landing folders."""
