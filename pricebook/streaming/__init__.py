"""Incremental (Structured Streaming) versions of the loaders."""
